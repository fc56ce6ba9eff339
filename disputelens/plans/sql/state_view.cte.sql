-- needs: state_year_totals, iso_codes, conflicts
-- Each country's yearly trade and conflict count.
SELECT coalesce(t.iso3, c.iso3) AS iso3, coalesce(t.year, c.year) AS year, t.imports, t.exports,
       coalesce(t.n_partners, 0) AS n_partners, coalesce(c.n_conflicts, 0) AS n_conflicts
FROM (
  SELECT i.iso3, s.year, sum(s.imports) AS imports, sum(s.exports) AS exports,
         CAST(sum(s.n_partners) AS BIGINT) AS n_partners
  FROM state_year_totals s JOIN iso_codes i ON s.ccode = i.CCode GROUP BY 1, 2
) t
FULL OUTER JOIN (
  SELECT Statecode AS iso3, Year AS year, count(DISTINCT Conflict_ID) AS n_conflicts FROM (
    SELECT Conflict_ID, Statecode_A AS Statecode, Year FROM conflicts
    UNION ALL SELECT Conflict_ID, Statecode_B, Year FROM conflicts
  ) GROUP BY 1, 2
) c ON t.iso3 = c.iso3 AND t.year = c.year
