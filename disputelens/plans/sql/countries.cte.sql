-- The state list with a country code: override, else dictionary, else null.
SELECT s.StateAbb, s.CCode, s.StateNme, coalesce(o.iso3, b.iso3) AS iso3
FROM state_codes s
LEFT JOIN iso_mapping b ON s.CCode = b.CCode
LEFT JOIN iso_overrides o ON s.CCode = o.CCode
