SELECT *, count(*) AS n_copies FROM dispute_dyads GROUP BY ALL HAVING count(*) > 1
