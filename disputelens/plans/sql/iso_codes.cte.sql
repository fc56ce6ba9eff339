-- needs: code_iso
-- State codes that have a country code.
SELECT CCode, iso3 FROM code_iso WHERE iso3 IS NOT NULL
