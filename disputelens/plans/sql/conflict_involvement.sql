-- needs: conflicts
SELECT Statecode, count(*) AS Total_Conflicts, ln(1 + count(*)) AS Log_Conflicts FROM (
  SELECT DISTINCT Conflict_ID, Statecode_A AS Statecode FROM conflicts
  UNION SELECT DISTINCT Conflict_ID, Statecode_B FROM conflicts
) GROUP BY Statecode
