-- needs: code_iso
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY disno, statea, stateb, year ORDER BY
      release DESC NULLS LAST, recorded_at DESC NULLS LAST, namea DESC NULLS LAST, nameb DESC NULLS LAST,
      strtyr DESC NULLS LAST, endyear DESC NULLS LAST, outcome DESC NULLS LAST, fatlev DESC NULLS LAST,
      hihost DESC NULLS LAST, rolea DESC NULLS LAST, roleb DESC NULLS LAST,
      CASE WHEN isnan(severity) THEN NULL ELSE severity END DESC NULLS LAST,
      CASE WHEN isnan(severitya) THEN NULL ELSE severitya END DESC NULLS LAST,
      CASE WHEN isnan(severityb) THEN NULL ELSE severityb END DESC NULLS LAST,
      war DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM dispute_dyads
    WHERE disno IS NOT NULL AND statea IS NOT NULL AND stateb IS NOT NULL AND year IS NOT NULL
  ) WHERE rn = 1
)
SELECT d.disno AS Conflict_ID, a.iso3 AS Statecode_A, b.iso3 AS Statecode_B, d.year AS Year,
       d.strtyr AS Start_Year, d.endyear AS End_Year, d.outcome AS Outcome, d.fatlev AS Fatality_Level,
       d.hihost AS Hostility, d.rolea AS Role_A, d.roleb AS Role_B, d.severity AS Severity,
       d.severitya AS Severity_A, d.severityb AS Severity_B
FROM latest d JOIN code_iso a ON d.statea = a.CCode JOIN code_iso b ON d.stateb = b.CCode
WHERE a.iso3 IS NOT NULL AND b.iso3 IS NOT NULL AND d.strtyr IS NOT NULL AND d.endyear IS NOT NULL
  AND d.outcome IS NOT NULL AND d.fatlev IS NOT NULL AND d.hihost IS NOT NULL
  AND d.severity IS NOT NULL AND NOT isnan(d.severity)
  AND d.severitya IS NOT NULL AND NOT isnan(d.severitya)
  AND d.severityb IS NOT NULL AND NOT isnan(d.severityb)
