-- needs: conflict_pairs, iso_pair_trade
-- Per conflict and country pair: duration and log mutual trade the year before it began.
SELECT p.Conflict_ID, p.state_lo, p.state_hi, CAST(p.e - p.s + 1 AS DOUBLE) AS duration, ln(1 + t.trade) AS x
FROM (
  SELECT Conflict_ID, state_lo, state_hi, min(Start_Year) AS s, max(End_Year) AS e
  FROM conflict_pairs GROUP BY 1, 2, 3
) p
JOIN iso_pair_trade t ON t.iso_lo = p.state_lo AND t.iso_hi = p.state_hi AND t.year = p.s - 1
WHERE t.trade > -1
