-- needs: trade
-- Both series of every pair; the years from one figure to the next lie on a straight line.
WITH figures AS (
  SELECT state_lo AS importer, state_hi AS exporter, year, imports_lo AS v FROM trade WHERE imports_lo >= 0
  UNION ALL
  SELECT state_hi, state_lo, year, imports_hi FROM trade WHERE imports_hi >= 0
),
spans AS (
  SELECT *, lead(year) OVER w AS y2, lead(v) OVER w AS v2
  FROM figures WHERE year IS NOT NULL WINDOW w AS (PARTITION BY importer, exporter ORDER BY year)
),
years AS (SELECT *, unnest(range(year, coalesce(y2, year + 1)))::INT AS y FROM spans)
SELECT importer, exporter, y AS year,
       CASE WHEN y = year THEN v ELSE v + (v2 - v) * (y - year) / (y2 - year) END AS imports,
       CASE WHEN y = year THEN 0 ELSE y2 - year - 1 END AS gap_years
FROM years
