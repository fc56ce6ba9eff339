SELECT d.disno, d.statea, d.stateb, d.year, count(DISTINCT a.pact_id) AS n_pacts,
       CAST(max(CASE WHEN a.defense = 1 THEN 1 ELSE 0 END) AS INTEGER) AS defense
FROM (SELECT DISTINCT disno, statea, stateb, year FROM dispute_dyads
      WHERE disno IS NOT NULL AND statea IS NOT NULL AND stateb IS NOT NULL AND year IS NOT NULL) d
JOIN alliance_years a ON a.ccode1 = d.statea AND a.ccode2 = d.stateb AND a.year = d.year
GROUP BY 1, 2, 3, 4
