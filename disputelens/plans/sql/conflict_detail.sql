-- needs: conflicts
WITH ranked AS (
  SELECT *, max(Fatality_Level) OVER (PARTITION BY Conflict_ID) AS Max_Fatality,
         row_number() OVER (PARTITION BY Conflict_ID ORDER BY Year DESC, Statecode_A DESC, Statecode_B DESC,
           Start_Year DESC, End_Year DESC, Outcome DESC, Fatality_Level DESC, Hostility DESC, Role_A DESC,
           Role_B DESC, Severity DESC, Severity_A DESC, Severity_B DESC) AS rn
  FROM conflicts
)
SELECT Conflict_ID, Max_Fatality, CAST(Start_Year AS VARCHAR) || ' - ' || CAST(End_Year AS VARCHAR) AS Period,
       Outcome,
       CASE Outcome WHEN 0 THEN 'Ongoing MID' WHEN 1 THEN 'Victory for State A' WHEN 2 THEN 'Victory for state B'
         WHEN 3 THEN 'Yield by State A' WHEN 4 THEN 'Yield by State B' WHEN 5 THEN 'Stalemate'
         WHEN 6 THEN 'Compromise' WHEN 7 THEN 'Released (for seizures)' WHEN 8 THEN 'Unclear' WHEN 9 THEN 'Missing' END
         AS Outcome_Label,
       Statecode_A AS State_A, Role_A,
       CASE Role_A WHEN 1 THEN 'Primary Initiator' WHEN 2 THEN 'Joiner on initiator side' WHEN 3 THEN 'Primary target'
         WHEN 4 THEN 'Joiner on target side' END AS Role_A_Label,
       Severity_A, Statecode_B AS State_B, Role_B,
       CASE Role_B WHEN 1 THEN 'Primary Initiator' WHEN 2 THEN 'Joiner on initiator side' WHEN 3 THEN 'Primary target'
         WHEN 4 THEN 'Joiner on target side' END AS Role_B_Label,
       Severity_B
FROM ranked WHERE rn = 1
