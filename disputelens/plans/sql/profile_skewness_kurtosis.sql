-- needs: num_long
SELECT column_name, any_value(n) AS n,
       CASE WHEN any_value(n) > 2 AND min(v) < max(v)
            THEN any_value(n) / ((any_value(n) - 1.0) * (any_value(n) - 2)) * sum(z ** 3) END AS skewness,
       CASE WHEN any_value(n) > 3 AND min(v) < max(v)
            THEN any_value(n) * (any_value(n) + 1.0) / ((any_value(n) - 1.0) * (any_value(n) - 2) * (any_value(n) - 3))
                 * sum(z ** 4)
                 - 3 * (any_value(n) - 1.0) ** 2 / ((any_value(n) - 2.0) * (any_value(n) - 3)) END AS kurtosis
FROM (
  SELECT column_name, v, count(v) OVER c AS n, (v - avg(v) OVER c) / nullif(stddev_samp(v) OVER c, 0) AS z
  FROM num_long WINDOW c AS (PARTITION BY column_name)
)
GROUP BY column_name
