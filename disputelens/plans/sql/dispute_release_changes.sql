-- The latest revision of every row within each release, a line per column, against the release before.
WITH versions AS (
  SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY disno, statea, stateb, year, release ORDER BY
    recorded_at DESC NULLS LAST, namea DESC NULLS LAST, nameb DESC NULLS LAST,
    strtyr DESC NULLS LAST, endyear DESC NULLS LAST, outcome DESC NULLS LAST, fatlev DESC NULLS LAST,
    hihost DESC NULLS LAST, rolea DESC NULLS LAST, roleb DESC NULLS LAST,
    CASE WHEN isnan(severity) THEN NULL ELSE severity END DESC NULLS LAST,
    CASE WHEN isnan(severitya) THEN NULL ELSE severitya END DESC NULLS LAST,
    CASE WHEN isnan(severityb) THEN NULL ELSE severityb END DESC NULLS LAST,
    war DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM dispute_dyads
  WHERE disno IS NOT NULL AND statea IS NOT NULL AND stateb IS NOT NULL AND year IS NOT NULL
  ) WHERE rn = 1
),
lines AS (
  SELECT disno, statea, stateb, year, release, column_name,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (
    SELECT disno, statea, stateb, year, release, unnest(['strtyr', 'endyear', 'outcome', 'fatlev', 'hihost', 'rolea', 'roleb', 'severity', 'severitya', 'severityb']) AS column_name,
           unnest([strtyr::DOUBLE, endyear::DOUBLE, outcome::DOUBLE, fatlev::DOUBLE, hihost::DOUBLE, rolea::DOUBLE, roleb::DOUBLE, severity::DOUBLE, severitya::DOUBLE, severityb::DOUBLE]) AS value
    FROM versions
  )
)
SELECT disno, statea, stateb, year, release, previous_release, column_name, old_value, value AS new_value FROM (
  SELECT *, lag(release) OVER w AS previous_release, lag(value) OVER w AS old_value
  FROM lines WINDOW w AS (PARTITION BY disno, statea, stateb, year, column_name ORDER BY release)
) WHERE previous_release IS NOT NULL AND old_value IS DISTINCT FROM value
