WITH vals AS (
  SELECT 'namea' AS column_name, namea AS value FROM dispute_dyads
  UNION ALL SELECT 'nameb', nameb FROM dispute_dyads
  UNION ALL SELECT 'notes', notes FROM dispute_dyads
  UNION ALL SELECT 'outcome', CAST(outcome AS VARCHAR) FROM dispute_dyads
  UNION ALL SELECT 'fatlev', CAST(fatlev AS VARCHAR) FROM dispute_dyads
  UNION ALL SELECT 'severity', CASE WHEN isnan(severity) THEN NULL ELSE CAST(severity AS VARCHAR) END FROM dispute_dyads
), counts AS (
  SELECT column_name, value, count(*) AS count FROM vals WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count,
       count / (SELECT count(*)::DOUBLE FROM dispute_dyads) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM counts)
WHERE rank <= 10
