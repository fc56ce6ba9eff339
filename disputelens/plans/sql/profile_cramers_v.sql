-- needs: code_long
WITH pairs AS (
  SELECT a.column_name AS x, b.column_name AS y, a.v AS xv, b.v AS yv
  FROM code_long a JOIN code_long b ON a.rid = b.rid WHERE a.v IS NOT NULL AND b.v IS NOT NULL
),
cells AS (SELECT x, y, xv, yv, count(*) AS n FROM pairs GROUP BY ALL),
a AS (SELECT x, y, xv, count(*) AS n FROM pairs GROUP BY ALL),
b AS (SELECT x, y, yv, count(*) AS n FROM pairs GROUP BY ALL)
SELECT x, y, CAST(sum(cells.n) AS BIGINT) AS n_pairs,
       CASE WHEN least(count(DISTINCT xv), count(DISTINCT yv)) > 1
            THEN sqrt((sum(cells.n * cells.n / (a.n * b.n)) - 1) / (least(count(DISTINCT xv), count(DISTINCT yv)) - 1))
       END AS cramers_v
FROM cells JOIN a USING (x, y, xv) JOIN b USING (x, y, yv) GROUP BY x, y
