-- needs: spending, conflicts
WITH present AS (SELECT iso3, year, spending FROM spending WHERE NOT isnan(spending)),
factors AS (
  SELECT b.iso3, b.year, b.spending / a.spending AS factor
  FROM present a JOIN present b ON b.iso3 = a.iso3 AND b.year = a.year + 1 WHERE a.spending > 0 AND b.spending > 0
), courses AS (
  SELECT e.iso3, e.year AS ends, list(f.factor ORDER BY f.year) AS g
  FROM factors e JOIN factors f ON f.iso3 = e.iso3 AND f.year BETWEEN e.year - 4 AND e.year
  GROUP BY e.iso3, e.year HAVING count(*) = 5
), compared AS (
  SELECT n.iso3, n.ends AS end_year, p.iso3 AS precedent, p.ends AS precedent_end,
         sqrt(((n.g[1] - p.g[1]) ** 2 + (n.g[2] - p.g[2]) ** 2 + (n.g[3] - p.g[3]) ** 2
               + (n.g[4] - p.g[4]) ** 2 + (n.g[5] - p.g[5]) ** 2) / 5) AS distance
  FROM courses n JOIN courses p ON p.ends < n.ends - 5
  WHERE n.ends = (SELECT max(year) FROM present l WHERE l.iso3 = n.iso3)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iso3 ORDER BY distance, precedent, precedent_end) AS rank FROM compared
)
SELECT iso3, end_year, CAST(rank AS INTEGER) AS rank, precedent, precedent_end, distance,
       (SELECT count(DISTINCT Conflict_ID) FROM conflicts c
        WHERE precedent IN (c.Statecode_A, c.Statecode_B)
          AND c.Year BETWEEN precedent_end + 1 AND precedent_end + 5) AS n_conflicts
FROM ranked WHERE rank <= 5
