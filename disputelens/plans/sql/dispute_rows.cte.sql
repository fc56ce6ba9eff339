-- Raw dispute rows, each with a row number.
SELECT row_number() OVER () AS rid, * FROM dispute_dyads
