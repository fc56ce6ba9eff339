-- needs: partner_shares
-- Importance that reaches a country over paths of every length, each link passing on 85 percent.
WITH members AS (
  SELECT iso3, year, count(*) AS n_partners, 0.15 / count(*) OVER (PARTITION BY year) AS mass
  FROM partner_shares GROUP BY iso3, year
), walk AS (
  SELECT iso3, year, 0 AS step, CAST(mass AS DOUBLE) AS mass FROM members
  UNION ALL
  SELECT s.partner, s.year, w.step + 1, sum(0.85 * w.mass * s.share)
  FROM walk w JOIN partner_shares s ON s.iso3 = w.iso3 AND s.year = w.year
  WHERE w.step < 150 GROUP BY s.partner, s.year, w.step
), ranks AS (SELECT iso3, year, sum(mass) AS centrality FROM walk GROUP BY iso3, year)
SELECT iso3, year, n_partners, centrality FROM members JOIN ranks USING (iso3, year)
