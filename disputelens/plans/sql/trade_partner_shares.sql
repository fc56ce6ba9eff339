-- needs: trade, iso_codes
SELECT iso3, partner, year, trade, CASE WHEN total > 0 THEN trade / total END AS share FROM (
  SELECT iso3, partner, year, sum(flow) AS trade, sum(sum(flow)) OVER (PARTITION BY iso3, year) AS total
  FROM (
    SELECT a.iso3, b.iso3 AS partner, f.year, f.flow
    FROM (
      SELECT state_lo AS s, state_hi AS p, year, imports_lo AS flow FROM trade
      UNION ALL SELECT state_lo, state_hi, year, imports_hi FROM trade
      UNION ALL SELECT state_hi, state_lo, year, imports_lo FROM trade
      UNION ALL SELECT state_hi, state_lo, year, imports_hi FROM trade
    ) f JOIN iso_codes a ON a.CCode = f.s JOIN iso_codes b ON b.CCode = f.p
    WHERE f.flow >= 0 AND a.iso3 <> b.iso3
  ) GROUP BY iso3, partner, year
)
