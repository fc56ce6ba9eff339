WITH kept AS (
  SELECT severitya AS x, severityb AS y FROM dispute_dyads
  WHERE severitya IS NOT NULL AND NOT isnan(severitya) AND severityb IS NOT NULL AND NOT isnan(severityb)
), b AS (
  SELECT min(x) AS xlo, (max(x) - min(x)) / 20 AS xw, min(y) AS ylo, (max(y) - min(y)) / 20 AS yw FROM kept
)
SELECT CASE WHEN xw = 0 THEN 1 ELSE least(20, greatest(1, CAST(floor((x - xlo) / xw) AS INTEGER) + 1)) END AS bx,
       CASE WHEN yw = 0 THEN 1 ELSE least(20, greatest(1, CAST(floor((y - ylo) / yw) AS INTEGER) + 1)) END AS by,
       count(*) AS count
FROM kept, b GROUP BY 1, 2
