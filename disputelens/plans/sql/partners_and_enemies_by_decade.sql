-- needs: iso_pair_trade, conflict_pairs
WITH edges AS (
  SELECT 'partner' AS relation, iso_lo, iso_hi, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, sum(trade) AS weight
  FROM iso_pair_trade WHERE trade IS NOT NULL GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'enemy', state_lo, state_hi, CAST(floor(Year / 10) * 10 AS INTEGER), CAST(count(DISTINCT Conflict_ID) AS DOUBLE)
  FROM conflict_pairs GROUP BY 1, 2, 3, 4
), both_ways AS (
  SELECT relation, iso_lo AS iso3, iso_hi AS other, decade, weight FROM edges WHERE weight > 0
  UNION ALL SELECT relation, iso_hi, iso_lo, decade, weight FROM edges WHERE weight > 0
)
SELECT iso3, decade, relation, CAST(rank AS INTEGER) AS rank, other, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY iso3, decade, relation ORDER BY weight DESC, other) AS rank FROM both_ways
) WHERE rank <= 5
