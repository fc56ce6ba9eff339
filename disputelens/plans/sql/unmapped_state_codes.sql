-- needs: code_iso
WITH sides AS (
  SELECT disno, statea AS code, statea, stateb FROM dispute_dyads WHERE statea IS NOT NULL
  UNION ALL
  SELECT disno, stateb AS code, statea, stateb FROM dispute_dyads
  WHERE stateb IS NOT NULL AND (statea IS NULL OR statea <> stateb)
), unmapped AS (
  SELECT * FROM sides WHERE code NOT IN (SELECT CCode FROM code_iso WHERE iso3 IS NOT NULL)
)
SELECT code, count(*) AS n_rows, count(DISTINCT disno) AS n_disputes,
       code IN (SELECT CCode FROM state_codes) AS in_state_list
FROM unmapped GROUP BY code
