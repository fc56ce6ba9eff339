-- needs: num_long
WITH vals AS (
  SELECT column_name, v AS num, NULL::VARCHAR AS txt FROM num_long
  UNION ALL SELECT 'outcome', CAST(outcome AS DOUBLE), NULL FROM dispute_dyads
  UNION ALL SELECT 'namea', NULL, namea FROM dispute_dyads
  UNION ALL SELECT 'nameb', NULL, nameb FROM dispute_dyads
), n AS (SELECT count(*)::DOUBLE AS n FROM dispute_dyads)
SELECT column_name,
       count(DISTINCT num) + count(DISTINCT txt) AS n_distinct,
       (count(DISTINCT num) + count(DISTINCT txt)) / any_value(n.n) AS p_distinct,
       count(*) FILTER (WHERE num IS NULL AND txt IS NULL) AS n_missing,
       count(*) FILTER (WHERE num IS NULL AND txt IS NULL) / any_value(n.n) AS p_missing,
       CASE WHEN column_name IN ('namea', 'nameb') THEN NULL ELSE count(*) FILTER (WHERE num = 0) END AS n_zero,
       CASE WHEN column_name IN ('namea', 'nameb') THEN NULL ELSE count(*) FILTER (WHERE num = 0) / any_value(n.n) END AS p_zero,
       CASE WHEN column_name IN ('namea', 'nameb') THEN NULL ELSE count(*) FILTER (WHERE num < 0) END AS n_negative,
       CASE WHEN column_name IN ('namea', 'nameb') THEN NULL ELSE count(*) FILTER (WHERE num < 0) / any_value(n.n) END AS p_negative
FROM vals, n GROUP BY column_name
