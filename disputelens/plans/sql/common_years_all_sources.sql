-- needs: conflicts, trade, spending
SELECT DISTINCT Year AS year FROM conflicts
WHERE Year IN (SELECT year FROM trade WHERE imports_lo IS NOT NULL OR imports_hi IS NOT NULL)
  AND Year IN (SELECT year FROM spending WHERE spending IS NOT NULL AND NOT isnan(spending))
