-- needs: sides
SELECT Conflict_ID, Statecode, Role,
       CASE Role WHEN 1 THEN 'Primary Initiator' WHEN 2 THEN 'Joiner on initiator side'
                 WHEN 3 THEN 'Primary target' WHEN 4 THEN 'Joiner on target side' END AS Role_Label,
       min(Year) AS First_Year, max(Year) AS Last_Year,
       count(DISTINCT opponent) FILTER (WHERE opponent <> Statecode) AS n_opponents, max(own_severity) AS Max_Severity
FROM sides GROUP BY Conflict_ID, Statecode, Role
