-- needs: spending
WITH present AS (SELECT iso3, year, spending FROM spending WHERE spending IS NOT NULL AND NOT isnan(spending)),
rises AS (
  SELECT b.iso3, b.year, b.year - row_number() OVER (PARTITION BY b.iso3 ORDER BY b.year) AS run
  FROM present a JOIN present b ON a.iso3 = b.iso3 AND b.year = a.year + 1 AND b.spending > a.spending
),
runs AS (SELECT iso3, CAST(min(year) - 1 AS INTEGER) AS start_year, max(year) AS end_year FROM rises GROUP BY iso3, run),
priced AS (
  SELECT r.*, a.spending AS spending_start, b.spending AS spending_end,
         CASE WHEN a.spending > 0 THEN b.spending / a.spending END AS growth
  FROM runs r JOIN present a ON a.iso3 = r.iso3 AND a.year = r.start_year
  JOIN present b ON b.iso3 = r.iso3 AND b.year = r.end_year
)
SELECT iso3, start_year, end_year, spending_start, spending_end, growth,
       row_number() OVER (PARTITION BY iso3 ORDER BY growth DESC NULLS LAST, start_year) AS growth_rank,
       end_year = (SELECT max(year) FROM present p WHERE p.iso3 = priced.iso3) AS ongoing
FROM priced
