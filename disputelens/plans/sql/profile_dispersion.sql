-- needs: num_long
SELECT column_name, var_samp(v) AS variance, stddev_samp(v) AS stddev FROM num_long GROUP BY 1
