-- needs: conflicts
SELECT *, CAST(Start_Year AS VARCHAR) || ' - ' || CAST(End_Year AS VARCHAR) AS Period,
       CASE Outcome WHEN 0 THEN 'Ongoing MID' WHEN 1 THEN 'Victory for State A' WHEN 2 THEN 'Victory for state B'
         WHEN 3 THEN 'Yield by State A' WHEN 4 THEN 'Yield by State B' WHEN 5 THEN 'Stalemate'
         WHEN 6 THEN 'Compromise' WHEN 7 THEN 'Released (for seizures)' WHEN 8 THEN 'Unclear' WHEN 9 THEN 'Missing' END
         AS Outcome_Label,
       CASE Role_A WHEN 1 THEN 'Primary Initiator' WHEN 2 THEN 'Joiner on initiator side' WHEN 3 THEN 'Primary target'
         WHEN 4 THEN 'Joiner on target side' END AS Role_A_Label,
       CASE Role_B WHEN 1 THEN 'Primary Initiator' WHEN 2 THEN 'Joiner on initiator side' WHEN 3 THEN 'Primary target'
         WHEN 4 THEN 'Joiner on target side' END AS Role_B_Label
FROM conflicts
