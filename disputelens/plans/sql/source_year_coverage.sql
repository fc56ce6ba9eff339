-- needs: trade, iso_codes, spending
WITH has AS (
  SELECT DISTINCT 'trade' AS source, i.iso3, t.year FROM (
    SELECT state_lo AS c, year FROM trade WHERE imports_lo IS NOT NULL OR imports_hi IS NOT NULL
    UNION ALL SELECT state_hi, year FROM trade WHERE imports_lo IS NOT NULL OR imports_hi IS NOT NULL
  ) t JOIN iso_codes i ON t.c = i.CCode
  UNION ALL
  SELECT DISTINCT 'spending', iso3, year FROM spending WHERE spending IS NOT NULL AND NOT isnan(spending)
), grid AS (
  SELECT DISTINCT h.source, h.iso3, CAST(g.generate_series AS INTEGER) AS year
  FROM (SELECT DISTINCT source, iso3 FROM has) h,
       generate_series(CASE WHEN h.source = 'trade' THEN 1870 ELSE 1949 END,
                       CASE WHEN h.source = 'trade' THEN 2014 ELSE 2023 END) g
)
SELECT source, iso3, year FROM grid
WHERE NOT EXISTS (SELECT 1 FROM has WHERE has.source = grid.source AND has.iso3 = grid.iso3 AND has.year = grid.year)
