-- needs: sides, iso_codes
SELECT t.Conflict_ID, t.Statecode AS target, p.ally, count(DISTINCT p.pact_id) AS n_pacts,
       CASE WHEN EXISTS (SELECT 1 FROM sides s WHERE s.Conflict_ID = t.Conflict_ID AND s.Statecode = p.ally
                         AND s.Role IN (3, 4)) THEN 'defended'
            WHEN EXISTS (SELECT 1 FROM sides s WHERE s.Conflict_ID = t.Conflict_ID AND s.Statecode = p.ally
                         AND s.Role IN (1, 2)) THEN 'opposed'
            ELSE 'absent' END AS response
FROM (SELECT DISTINCT Conflict_ID, Statecode FROM sides WHERE Role = 3) t
JOIN (SELECT Conflict_ID, min(Start_Year) AS first_year FROM sides GROUP BY 1) f ON f.Conflict_ID = t.Conflict_ID
JOIN (
  SELECT a.iso3 AS state, b.iso3 AS ally, y.year, y.pact_id FROM alliance_years y
  JOIN iso_codes a ON a.CCode = y.ccode1 JOIN iso_codes b ON b.CCode = y.ccode2 WHERE y.defense = 1
  UNION ALL
  SELECT b.iso3, a.iso3, y.year, y.pact_id FROM alliance_years y
  JOIN iso_codes a ON a.CCode = y.ccode1 JOIN iso_codes b ON b.CCode = y.ccode2 WHERE y.defense = 1
) p ON p.state = t.Statecode AND p.ally <> t.Statecode AND p.year = f.first_year
GROUP BY t.Conflict_ID, t.Statecode, p.ally
