-- needs: dispute_rows
-- The name and code columns of the disputes in long form, as text.
SELECT rid, 'namea' AS column_name, namea AS v FROM dispute_rows
UNION ALL SELECT rid, 'nameb', nameb FROM dispute_rows
UNION ALL SELECT rid, 'outcome', CAST(outcome AS VARCHAR) FROM dispute_rows
UNION ALL SELECT rid, 'rolea', CAST(rolea AS VARCHAR) FROM dispute_rows
UNION ALL SELECT rid, 'roleb', CAST(roleb AS VARCHAR) FROM dispute_rows
UNION ALL SELECT rid, 'war', CAST(war AS VARCHAR) FROM dispute_rows
