-- needs: state_view, spending, iso_codes
WITH pacts AS (
  SELECT i.iso3, a.year, count(DISTINCT a.pact_id) AS n_pacts,
         count(DISTINCT a.pact_id) FILTER (WHERE a.defense = 1) AS n_defense_pacts
  FROM alliance_years a JOIN iso_codes i ON a.ccode1 = i.CCode GROUP BY 1, 2
), keys AS (
  SELECT iso3, year FROM state_view UNION SELECT iso3, year FROM spending UNION SELECT iso3, year FROM pacts
)
SELECT k.iso3, k.year, coalesce(v.n_conflicts, 0) AS n_conflicts, v.imports, v.exports,
       coalesce(v.n_partners, 0) AS n_partners, s.spending, s.share_gdp,
       coalesce(p.n_pacts, 0) AS n_pacts, coalesce(p.n_defense_pacts, 0) AS n_defense_pacts
FROM keys k
LEFT JOIN state_view v ON v.iso3 = k.iso3 AND v.year = k.year
LEFT JOIN spending s ON s.iso3 = k.iso3 AND s.year = k.year
LEFT JOIN pacts p ON p.iso3 = k.iso3 AND p.year = k.year
