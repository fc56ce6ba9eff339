-- needs: conflicts
SELECT count(DISTINCT Conflict_ID) AS Recorded_Conflicts, min(Start_Year) AS Year_Min, max(End_Year) AS Year_Max,
       CAST(min(Start_Year) AS VARCHAR) || ' - ' || CAST(max(End_Year) AS VARCHAR) AS Year_Range,
       count(DISTINCT Statecode_A) AS Involved_States
FROM conflicts
