SELECT *, CASE WHEN outcome IS NOT NULL AND outcome NOT BETWEEN 0 AND 9 THEN 'unknown_outcome'
               ELSE 'unknown_role' END AS reason
FROM dispute_dyads
WHERE (outcome IS NOT NULL AND outcome NOT BETWEEN 0 AND 9)
   OR (rolea IS NOT NULL AND rolea NOT BETWEEN 1 AND 4)
   OR (roleb IS NOT NULL AND roleb NOT BETWEEN 1 AND 4)
