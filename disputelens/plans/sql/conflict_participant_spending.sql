-- needs: conflicts, spending
SELECT p.Conflict_ID, p.Statecode, p.Year, s.spending, s.share_gdp FROM (
  SELECT DISTINCT Conflict_ID, Statecode_A AS Statecode, Year FROM conflicts
  UNION SELECT DISTINCT Conflict_ID, Statecode_B, Year FROM conflicts
) p LEFT JOIN spending s ON s.iso3 = p.Statecode AND s.year = p.Year
