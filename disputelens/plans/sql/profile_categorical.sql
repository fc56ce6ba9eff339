WITH vals AS (
  SELECT 'namea' AS column_name, namea AS v FROM dispute_dyads
  UNION ALL SELECT 'nameb', nameb FROM dispute_dyads
  UNION ALL SELECT 'notes', notes FROM dispute_dyads
  UNION ALL SELECT 'outcome', CAST(outcome AS VARCHAR) FROM dispute_dyads
)
SELECT column_name, count(DISTINCT v) AS n_classes, count(*) FILTER (WHERE v IS NULL) / count(*)::DOUBLE AS p_missing
FROM vals GROUP BY 1
