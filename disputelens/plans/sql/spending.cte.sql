-- Spending with trimmed upper-case codes, one row per code and year: greatest spending, then share.
SELECT iso3, year, country, spending, share_gdp, estimate FROM (
  SELECT *, row_number() OVER (
      PARTITION BY iso3, year
      ORDER BY CASE WHEN isnan(spending) THEN NULL ELSE spending END DESC NULLS LAST,
               CASE WHEN isnan(share_gdp) THEN NULL ELSE share_gdp END DESC NULLS LAST,
               country DESC, estimate DESC NULLS LAST) AS rn
  FROM (SELECT upper(trim(iso3)) AS iso3, country, year, spending, share_gdp, estimate FROM military_spending)
) WHERE rn = 1
