-- needs: num_pairs
WITH cells AS (
  SELECT x, y, xv, yv, count(*)::DOUBLE AS c FROM num_pairs GROUP BY 1, 2, 3, 4
), cd AS (
  SELECT a.x, a.y,
         sum(CASE WHEN b.yv > a.yv THEN a.c * b.c ELSE 0 END) AS C,
         sum(CASE WHEN b.yv < a.yv THEN a.c * b.c ELSE 0 END) AS D
  FROM cells a JOIN cells b ON a.x = b.x AND a.y = b.y AND a.xv < b.xv GROUP BY 1, 2
), n AS (
  SELECT x, y, sum(c) AS n FROM cells GROUP BY 1, 2
), tx AS (
  SELECT x, y, sum(k * (k - 1) / 2) AS tx FROM (SELECT x, y, xv, sum(c) AS k FROM cells GROUP BY 1, 2, 3) GROUP BY 1, 2
), ty AS (
  SELECT x, y, sum(k * (k - 1) / 2) AS ty FROM (SELECT x, y, yv, sum(c) AS k FROM cells GROUP BY 1, 2, 3) GROUP BY 1, 2
)
SELECT n.x, n.y, CAST(n.n AS BIGINT) AS n_pairs,
       CASE WHEN n.n >= 2 AND n.n * (n.n - 1) / 2 - tx.tx > 0 AND n.n * (n.n - 1) / 2 - ty.ty > 0
            THEN (coalesce(cd.C, 0) - coalesce(cd.D, 0))
                 / sqrt((n.n * (n.n - 1) / 2 - tx.tx) * (n.n * (n.n - 1) / 2 - ty.ty)) END AS correlation
FROM n JOIN tx ON n.x = tx.x AND n.y = tx.y JOIN ty ON n.x = ty.x AND n.y = ty.y
LEFT JOIN cd ON n.x = cd.x AND n.y = cd.y
