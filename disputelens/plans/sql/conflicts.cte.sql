-- needs: code_iso
-- Raw dispute rows renamed, recoded on both sides, incomplete rows dropped.
SELECT d.disno AS Conflict_ID, a.iso3 AS Statecode_A, b.iso3 AS Statecode_B, d.year AS Year,
       d.strtyr AS Start_Year, d.endyear AS End_Year, d.outcome AS Outcome, d.fatlev AS Fatality_Level,
       d.hihost AS Hostility, d.rolea AS Role_A, d.roleb AS Role_B, d.severity AS Severity,
       d.severitya AS Severity_A, d.severityb AS Severity_B
FROM dispute_dyads d
JOIN code_iso a ON d.statea = a.CCode
JOIN code_iso b ON d.stateb = b.CCode
WHERE a.iso3 IS NOT NULL AND b.iso3 IS NOT NULL AND d.disno IS NOT NULL AND d.year IS NOT NULL
  AND d.strtyr IS NOT NULL AND d.endyear IS NOT NULL AND d.outcome IS NOT NULL AND d.fatlev IS NOT NULL
  AND d.hihost IS NOT NULL AND d.rolea IS NOT NULL AND d.roleb IS NOT NULL
  AND d.severity IS NOT NULL AND NOT isnan(d.severity)
  AND d.severitya IS NOT NULL AND NOT isnan(d.severitya)
  AND d.severityb IS NOT NULL AND NOT isnan(d.severityb)
