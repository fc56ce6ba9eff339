-- needs: sides, state_view, spending
SELECT c.Conflict_ID, c.Statecode, c.phase,
       count(t.trade) AS n_trade_years, avg(t.trade) AS mean_trade,
       count(s.spending) AS n_spending_years, avg(s.spending) AS mean_spending
FROM (
  SELECT p.*, h.phase,
         CASE h.phase WHEN 'before' THEN first_year - 5 WHEN 'during' THEN first_year ELSE last_year + 1 END AS lo,
         CASE h.phase WHEN 'before' THEN first_year - 1 WHEN 'during' THEN last_year ELSE last_year + 5 END AS hi
  FROM (
    SELECT DISTINCT Conflict_ID, Statecode, min(Start_Year) OVER (PARTITION BY Conflict_ID) AS first_year,
           max(End_Year) OVER (PARTITION BY Conflict_ID) AS last_year FROM sides
  ) p CROSS JOIN (VALUES ('before'), ('during'), ('after')) h(phase)
) c
LEFT JOIN (SELECT DISTINCT y.year FROM (
    SELECT year FROM state_view UNION ALL SELECT year FROM spending) y) y ON y.year BETWEEN c.lo AND c.hi
LEFT JOIN (
  SELECT iso3, year, CASE WHEN imports IS NOT NULL OR exports IS NOT NULL
                          THEN coalesce(imports, 0) + coalesce(exports, 0) END AS trade FROM state_view
) t ON t.iso3 = c.Statecode AND t.year = y.year
LEFT JOIN (SELECT * FROM spending WHERE NOT isnan(spending)) s ON s.iso3 = c.Statecode AND s.year = y.year
GROUP BY c.Conflict_ID, c.Statecode, c.phase
