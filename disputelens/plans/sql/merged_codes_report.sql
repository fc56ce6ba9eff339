-- needs: countries
SELECT iso3, count(*) AS n_codes, list(CCode ORDER BY CCode) AS codes FROM (
  SELECT DISTINCT iso3, CCode FROM countries WHERE iso3 IS NOT NULL
) GROUP BY iso3 HAVING count(*) > 1
