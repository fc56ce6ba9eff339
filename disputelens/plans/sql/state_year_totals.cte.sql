-- needs: trade
-- Imports, exports and partner count per state code and year.
SELECT ccode, year, sum(imp) AS imports, sum(exp) AS exports, count(*) AS n_partners FROM (
  SELECT state_lo AS ccode, year, imports_lo AS imp, imports_hi AS exp FROM trade
  UNION ALL
  SELECT state_hi AS ccode, year, imports_hi AS imp, imports_lo AS exp FROM trade
) GROUP BY 1, 2
