-- needs: state_view, spending
SELECT iso3, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN min(spending) < max(spending) AND min(trade) < max(trade)
            THEN corr(spending, trade) END AS trade_correlation,
       CASE WHEN min(spending) < max(spending) AND min(n_partners) < max(n_partners)
            THEN corr(spending, n_partners) END AS partner_correlation
FROM (
  SELECT s.iso3, s.year, s.spending, coalesce(v.imports, 0) + coalesce(v.exports, 0) AS trade, v.n_partners
  FROM spending s JOIN state_view v ON v.iso3 = s.iso3 AND v.year = s.year
  WHERE s.spending IS NOT NULL AND NOT isnan(s.spending) AND (v.imports IS NOT NULL OR v.exports IS NOT NULL)
)
GROUP BY iso3
