SELECT count(*) AS n_rows, 20 AS n_columns FROM dispute_dyads
