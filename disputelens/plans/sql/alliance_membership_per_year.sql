SELECT ccode1 AS ccode, year, count(DISTINCT pact_id) AS n_pacts, count(DISTINCT ccode2) AS n_partners,
       count(DISTINCT pact_id) FILTER (WHERE defense = 1) AS n_defense,
       count(DISTINCT pact_id) FILTER (WHERE neutrality = 1) AS n_neutrality,
       count(DISTINCT pact_id) FILTER (WHERE nonaggression = 1) AS n_nonaggression,
       count(DISTINCT pact_id) FILTER (WHERE entente = 1) AS n_entente
FROM alliance_years GROUP BY 1, 2
