-- needs: num_long
WITH b AS (
  SELECT column_name, min(v) AS lo, (max(v) - min(v)) / 10 AS w FROM num_long WHERE v IS NOT NULL GROUP BY 1
), binned AS (
  SELECT l.column_name,
         CASE WHEN b.w = 0 THEN 1 ELSE least(10, greatest(1, CAST(floor((l.v - b.lo) / b.w) AS INTEGER) + 1)) END AS bin
  FROM num_long l JOIN b ON l.column_name = b.column_name WHERE l.v IS NOT NULL
), grid AS (
  SELECT b.column_name, b.lo, b.w, CAST(g.generate_series AS INTEGER) AS bin FROM b, generate_series(1, 10) g
)
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       (SELECT count(*) FROM binned x WHERE x.column_name = g.column_name AND x.bin = g.bin) AS count
FROM grid g
