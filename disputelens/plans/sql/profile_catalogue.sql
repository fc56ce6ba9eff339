-- needs: num_long
WITH cols(position, column_name, data_type, kind) AS (VALUES
  (1, 'disno', 'bigint', 'numeric'), (2, 'statea', 'int', 'numeric'), (3, 'stateb', 'int', 'numeric'),
  (4, 'namea', 'string', 'categorical'), (5, 'nameb', 'string', 'categorical'), (6, 'year', 'int', 'numeric'),
  (7, 'strtyr', 'int', 'numeric'), (8, 'endyear', 'int', 'numeric'), (9, 'outcome', 'int', 'numeric'),
  (10, 'fatlev', 'int', 'numeric'), (11, 'hihost', 'int', 'numeric'), (12, 'rolea', 'int', 'numeric'),
  (13, 'roleb', 'int', 'numeric'), (14, 'severity', 'double', 'numeric'), (15, 'severitya', 'double', 'numeric'),
  (16, 'severityb', 'double', 'numeric'), (17, 'war', 'int', 'numeric'), (18, 'release', 'int', 'numeric'),
  (19, 'recorded_at', 'timestamp', 'categorical'), (20, 'notes', 'string', 'categorical')
), ranges AS (
  SELECT 'disno' AS column_name, min(disno)::DOUBLE AS lo, max(disno)::DOUBLE AS hi FROM dispute_dyads
  UNION ALL SELECT 'statea', min(statea), max(statea) FROM dispute_dyads
  UNION ALL SELECT 'stateb', min(stateb), max(stateb) FROM dispute_dyads
  UNION ALL SELECT 'strtyr', min(strtyr), max(strtyr) FROM dispute_dyads
  UNION ALL SELECT 'endyear', min(endyear), max(endyear) FROM dispute_dyads
  UNION ALL SELECT 'outcome', min(outcome), max(outcome) FROM dispute_dyads
  UNION ALL SELECT 'rolea', min(rolea), max(rolea) FROM dispute_dyads
  UNION ALL SELECT 'roleb', min(roleb), max(roleb) FROM dispute_dyads
  UNION ALL SELECT 'war', min(war), max(war) FROM dispute_dyads
  UNION ALL SELECT 'release', min(release), max(release) FROM dispute_dyads
  UNION ALL SELECT column_name, min(v), max(v) FROM num_long GROUP BY column_name
)
SELECT c.position, c.column_name, c.data_type, c.kind, r.lo AS min_value, r.hi AS max_value
FROM cols c LEFT JOIN ranges r ON c.column_name = r.column_name
