-- needs: conflicts
SELECT Statecode, Year, count(DISTINCT Conflict_ID) AS n_conflicts FROM (
  SELECT Conflict_ID, Statecode_A AS Statecode, Year FROM conflicts
  UNION ALL SELECT Conflict_ID, Statecode_B, Year FROM conflicts
) GROUP BY 1, 2
