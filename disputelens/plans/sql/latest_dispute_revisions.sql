SELECT disno, statea, stateb, namea, nameb, year, strtyr, endyear, outcome, fatlev, hihost, rolea, roleb,
       severity, severitya, severityb, war, release, recorded_at, notes
FROM (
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
