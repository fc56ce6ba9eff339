-- needs: trade, iso_codes
-- Mutual trade of two different countries per year over all their codes; null when no figure.
SELECT least(a.iso3, b.iso3) AS iso_lo, greatest(a.iso3, b.iso3) AS iso_hi, t.year,
       sum(coalesce(t.imports_lo, 0) + coalesce(t.imports_hi, 0))
         FILTER (WHERE t.imports_lo IS NOT NULL OR t.imports_hi IS NOT NULL) AS trade,
       bool_or(t.imports_lo IS NOT NULL OR t.imports_hi IS NOT NULL) AS has_figure
FROM trade t JOIN iso_codes a ON t.state_lo = a.CCode JOIN iso_codes b ON t.state_hi = b.CCode
WHERE a.iso3 <> b.iso3
GROUP BY 1, 2, 3
