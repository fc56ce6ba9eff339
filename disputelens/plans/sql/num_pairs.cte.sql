-- needs: num_long
-- Every ordered pair of numeric columns over the rows where both are present.
SELECT a.rid, a.column_name AS x, b.column_name AS y, a.v AS xv, b.v AS yv
FROM num_long a JOIN num_long b ON a.rid = b.rid
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
