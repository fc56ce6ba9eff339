-- Reconciled trade: per unordered pair and year, the latest report, then the greater flows.
SELECT state_lo, state_hi, year, imports_lo, imports_hi, reported_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY state_lo, state_hi, year
      ORDER BY reported_at DESC, imports_lo DESC NULLS LAST, imports_hi DESC NULLS LAST) AS rn
  FROM (
    SELECT least(ccode1, ccode2) AS state_lo, greatest(ccode1, ccode2) AS state_hi, year,
           CASE WHEN f_lo = -9 OR isnan(f_lo) THEN NULL ELSE f_lo END AS imports_lo,
           CASE WHEN f_hi = -9 OR isnan(f_hi) THEN NULL ELSE f_hi END AS imports_hi,
           reported_at
    FROM (
      SELECT *, CASE WHEN ccode1 < ccode2 THEN flow1 ELSE flow2 END AS f_lo,
                CASE WHEN ccode1 < ccode2 THEN flow2 ELSE flow1 END AS f_hi
      FROM trade_flows WHERE ccode1 <> ccode2
    )
  )
) WHERE rn = 1
