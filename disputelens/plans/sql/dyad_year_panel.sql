-- needs: trade, iso_codes, conflicts, spending
WITH figures AS (
  SELECT least(a.iso3, b.iso3) AS lo, greatest(a.iso3, b.iso3) AS hi, f.year, sum(f.flow) AS trade
  FROM (
    SELECT state_lo, state_hi, year, imports_lo AS flow FROM trade
    UNION ALL SELECT state_lo, state_hi, year, imports_hi FROM trade
  ) f JOIN iso_codes a ON a.CCode = f.state_lo JOIN iso_codes b ON b.CCode = f.state_hi
  WHERE f.flow >= 0 AND a.iso3 <> b.iso3 GROUP BY ALL
), allies AS (
  SELECT DISTINCT least(a.iso3, b.iso3) AS lo, greatest(a.iso3, b.iso3) AS hi, y.year
  FROM alliance_years y JOIN iso_codes a ON a.CCode = y.ccode1 JOIN iso_codes b ON b.CCode = y.ccode2
  WHERE a.iso3 <> b.iso3
), wars AS (
  SELECT least(Statecode_A, Statecode_B) AS lo, greatest(Statecode_A, Statecode_B) AS hi, Year AS year,
         count(DISTINCT Conflict_ID) AS n
  FROM conflicts WHERE Statecode_A <> Statecode_B GROUP BY ALL
), years AS (
  SELECT lo, hi, CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM (
    SELECT lo, hi, year FROM figures UNION ALL SELECT lo, hi, year FROM allies UNION ALL SELECT lo, hi, year FROM wars
  ) GROUP BY lo, hi
), budgets AS (SELECT iso3, year, spending FROM spending WHERE NOT isnan(spending))
SELECT y.lo AS state_lo, y.hi AS state_hi, y.year, f.trade, s.spending AS spending_lo, t.spending AS spending_hi,
       a.lo IS NOT NULL AS allied, coalesce(w.n, 0) AS n_conflicts,
       y.year - max(w.year) OVER (PARTITION BY y.lo, y.hi ORDER BY y.year) AS peace_years
FROM years y
LEFT JOIN figures f ON f.lo = y.lo AND f.hi = y.hi AND f.year = y.year
LEFT JOIN allies a ON a.lo = y.lo AND a.hi = y.hi AND a.year = y.year
LEFT JOIN wars w ON w.lo = y.lo AND w.hi = y.hi AND w.year = y.year
LEFT JOIN budgets s ON s.iso3 = y.lo AND s.year = y.year
LEFT JOIN budgets t ON t.iso3 = y.hi AND t.year = y.year
