-- needs: code_iso
WITH tagged AS (
  SELECT CASE
    WHEN a.iso3 IS NULL THEN 'statea_unmapped'
    WHEN b.iso3 IS NULL THEN 'stateb_unmapped'
    WHEN d.disno IS NULL OR d.year IS NULL OR d.strtyr IS NULL OR d.endyear IS NULL OR d.outcome IS NULL
      OR d.fatlev IS NULL OR d.hihost IS NULL OR d.rolea IS NULL OR d.roleb IS NULL
      OR d.severity IS NULL OR isnan(d.severity) OR d.severitya IS NULL OR isnan(d.severitya)
      OR d.severityb IS NULL OR isnan(d.severityb) THEN 'missing_value'
    ELSE 'kept' END AS reason
  FROM dispute_dyads d LEFT JOIN code_iso a ON d.statea = a.CCode LEFT JOIN code_iso b ON d.stateb = b.CCode
), reasons(reason) AS (VALUES ('statea_unmapped'), ('stateb_unmapped'), ('missing_value'), ('kept'))
SELECT r.reason, (SELECT count(*) FROM tagged t WHERE t.reason = r.reason) AS n_rows FROM reasons r
