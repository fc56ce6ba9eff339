-- needs: conflicts, trade, iso_codes, spending
SELECT DISTINCT iso3 FROM (SELECT Statecode_A AS iso3 FROM conflicts UNION SELECT Statecode_B FROM conflicts) w
WHERE iso3 IN (
  SELECT i.iso3 FROM (
    SELECT state_lo AS c FROM trade WHERE imports_lo IS NOT NULL OR imports_hi IS NOT NULL
    UNION SELECT state_hi FROM trade WHERE imports_lo IS NOT NULL OR imports_hi IS NOT NULL
  ) t JOIN iso_codes i ON t.c = i.CCode
) AND iso3 IN (SELECT iso3 FROM spending WHERE spending IS NOT NULL AND NOT isnan(spending))
