-- needs: num_long
SELECT c.column_name, avg(c.v) AS mean, quantile_cont(c.v, 0.5) AS median,
       (SELECT m.v FROM num_long m WHERE m.column_name = c.column_name AND m.v IS NOT NULL
        GROUP BY m.v ORDER BY count(*) DESC, m.v LIMIT 1) AS mode
FROM num_long c GROUP BY c.column_name
