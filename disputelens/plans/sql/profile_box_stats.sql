-- needs: num_long
WITH q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM num_long WHERE v IS NOT NULL GROUP BY 1
)
SELECT q.column_name, q.q1, q.median, q.q3,
       min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN num_long l ON l.column_name = q.column_name AND l.v IS NOT NULL
GROUP BY q.column_name, q.q1, q.median, q.q3
