-- needs: conflicts
WITH pick AS (SELECT Conflict_ID FROM conflicts GROUP BY Conflict_ID ORDER BY count(*) DESC, Conflict_ID LIMIT 1)
SELECT *, CAST(row_number() OVER (ORDER BY Year, Statecode_A, Statecode_B, Start_Year, End_Year, Outcome,
         Fatality_Level, Hostility, Role_A, Role_B, Severity, Severity_A, Severity_B) AS INTEGER) AS Position
FROM conflicts WHERE Conflict_ID IN (SELECT Conflict_ID FROM pick)
