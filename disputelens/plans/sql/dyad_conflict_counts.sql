-- needs: conflict_pairs
SELECT state_lo, state_hi, count(DISTINCT Conflict_ID) AS n_conflicts, min(Year) AS first_year, max(Year) AS last_year
FROM conflict_pairs GROUP BY 1, 2
