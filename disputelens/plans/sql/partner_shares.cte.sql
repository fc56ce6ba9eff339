-- needs: trade, iso_codes
-- Trade above 0 of every country with every partner per year, and its share in the country's total.
SELECT iso3, partner, year, trade / sum(trade) OVER (PARTITION BY iso3, year) AS share FROM (
  SELECT a.iso3, b.iso3 AS partner, f.year, sum(f.flow) AS trade
  FROM (
    SELECT state_lo AS s, state_hi AS p, year, unnest([imports_lo, imports_hi]) AS flow FROM trade
    UNION ALL SELECT state_hi, state_lo, year, unnest([imports_lo, imports_hi]) FROM trade
  ) f JOIN iso_codes a ON a.CCode = f.s JOIN iso_codes b ON b.CCode = f.p
  WHERE f.flow > 0 AND a.iso3 <> b.iso3 GROUP BY ALL
)
