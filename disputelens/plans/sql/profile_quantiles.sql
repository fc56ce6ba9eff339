-- needs: num_long
SELECT column_name, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM num_long GROUP BY column_name
