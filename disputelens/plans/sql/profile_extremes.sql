-- needs: num_long
SELECT column_name, min(v) AS minimum, max(v) AS maximum, max(v) - min(v) AS range FROM num_long GROUP BY 1
