WITH v AS (
  SELECT outcome, severity AS v FROM dispute_dyads
  WHERE outcome IS NOT NULL AND severity IS NOT NULL AND NOT isnan(severity)
), q AS (
  SELECT outcome, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1
)
SELECT q.outcome, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON v.outcome = q.outcome GROUP BY q.outcome, q.n, q.q1, q.median, q.q3
