-- needs: state_view, spending
WITH points AS (
  SELECT s.spending, coalesce(v.imports, 0) + coalesce(v.exports, 0) AS trade, coalesce(v.n_conflicts > 0, false) AS in_conflict
  FROM spending s JOIN state_view v ON s.iso3 = v.iso3 AND s.year = v.year
  WHERE s.spending IS NOT NULL AND NOT isnan(s.spending) AND (v.imports IS NOT NULL OR v.exports IS NOT NULL)
)
SELECT in_conflict, count(*) AS n_points,
       CASE WHEN count(*) >= 2 AND stddev_samp(spending) > 0 AND stddev_samp(trade) > 0
            THEN covar_samp(spending, trade) / (stddev_samp(spending) * stddev_samp(trade)) END AS correlation
FROM points GROUP BY in_conflict
