-- needs: conflicts
SELECT * FROM conflicts
