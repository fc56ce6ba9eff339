-- needs: conflicts, spending
WITH span AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (SELECT Year AS y FROM conflicts UNION ALL SELECT year FROM spending)
), years AS (
  SELECT CAST(generate_series AS INTEGER) AS year FROM span, generate_series(span.lo, span.hi)
)
SELECT y.year,
       (SELECT count(DISTINCT Conflict_ID) FROM conflicts c WHERE c.Year = y.year) AS active_conflicts,
       (SELECT sum(spending) FROM spending s WHERE s.year = y.year AND s.spending IS NOT NULL AND NOT isnan(s.spending)) AS world_spending,
       (SELECT count(DISTINCT iso3) FROM spending s WHERE s.year = y.year AND s.spending IS NOT NULL AND NOT isnan(s.spending)) AS n_reporting
FROM years y
