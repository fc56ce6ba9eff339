-- needs: dispute_rows
-- The numeric dispute columns in long form, one row per input row and column, NaN as null.
SELECT rid, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM (
  SELECT rid, 'year' AS column_name, CAST(year AS DOUBLE) AS v FROM dispute_rows
  UNION ALL SELECT rid, 'fatlev', CAST(fatlev AS DOUBLE) FROM dispute_rows
  UNION ALL SELECT rid, 'hihost', CAST(hihost AS DOUBLE) FROM dispute_rows
  UNION ALL SELECT rid, 'severity', severity FROM dispute_rows
  UNION ALL SELECT rid, 'severitya', severitya FROM dispute_rows
  UNION ALL SELECT rid, 'severityb', severityb FROM dispute_rows
)
