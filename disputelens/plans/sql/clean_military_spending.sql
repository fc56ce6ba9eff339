-- needs: spending
SELECT iso3, year, country, spending, share_gdp, estimate FROM spending
