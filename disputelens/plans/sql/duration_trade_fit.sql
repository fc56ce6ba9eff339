-- needs: prior_trade_points
SELECT count(*) AS n_points, regr_intercept(duration, x) AS intercept, regr_slope(duration, x) AS slope,
       regr_r2(duration, x) AS r2
FROM prior_trade_points
