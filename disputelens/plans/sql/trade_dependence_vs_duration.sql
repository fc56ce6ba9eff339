-- needs: prior_trade_points
SELECT count(*) AS n_points,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(duration) > 0
            THEN covar_samp(x, duration) / (stddev_samp(x) * stddev_samp(duration)) END AS correlation
FROM prior_trade_points
