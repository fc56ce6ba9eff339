-- needs: conflicts
SELECT DISTINCT Statecode_A FROM conflicts
