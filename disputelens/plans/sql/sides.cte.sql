-- needs: conflicts
-- Both sides of every conflict row, with the side's own role and severity.
SELECT Conflict_ID, Statecode_A AS Statecode, Role_A AS Role, Severity_A AS own_severity, Statecode_B AS opponent,
       Year, Start_Year, End_Year FROM conflicts
UNION ALL
SELECT Conflict_ID, Statecode_B, Role_B, Severity_B, Statecode_A, Year, Start_Year, End_Year FROM conflicts
