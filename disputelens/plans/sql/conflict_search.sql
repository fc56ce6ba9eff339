-- needs: conflicts
WITH pick AS (
  SELECT Statecode_A FROM conflicts GROUP BY Statecode_A ORDER BY count(*) DESC, Statecode_A LIMIT 1
)
SELECT c.* FROM conflicts c WHERE c.Statecode_A IN (SELECT Statecode_A FROM pick) AND c.Year BETWEEN 1900 AND 1950
