WITH vals AS (
  SELECT 'namea' AS column_name, namea AS value FROM dispute_dyads
  UNION ALL SELECT 'nameb', nameb FROM dispute_dyads
  UNION ALL SELECT 'outcome', CAST(outcome AS VARCHAR) FROM dispute_dyads
  UNION ALL SELECT 'fatlev', CAST(fatlev AS VARCHAR) FROM dispute_dyads
  UNION ALL SELECT 'hihost', CAST(hihost AS VARCHAR) FROM dispute_dyads
)
SELECT column_name, value, count(*) AS count, count(*) / (SELECT count(*)::DOUBLE FROM dispute_dyads) AS share
FROM vals WHERE value IS NOT NULL GROUP BY 1, 2
