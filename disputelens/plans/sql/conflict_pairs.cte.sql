-- needs: conflicts
-- Conflict rows between two different countries as unordered pairs.
SELECT Conflict_ID, least(Statecode_A, Statecode_B) AS state_lo, greatest(Statecode_A, Statecode_B) AS state_hi,
       Year, Start_Year, End_Year
FROM conflicts WHERE Statecode_A <> Statecode_B
