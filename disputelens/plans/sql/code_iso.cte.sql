-- needs: countries
-- One country code (or null) per listed state code.
SELECT CCode, min(iso3) AS iso3 FROM countries GROUP BY CCode
