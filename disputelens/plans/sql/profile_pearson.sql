-- needs: num_pairs
SELECT x, y, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(xv) > 0 AND stddev_samp(yv) > 0
            THEN covar_samp(xv, yv) / (stddev_samp(xv) * stddev_samp(yv)) END AS correlation
FROM num_pairs GROUP BY 1, 2
