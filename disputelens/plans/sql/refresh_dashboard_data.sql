-- needs: countries, conflicts
SELECT 'countries' AS table_name, count(*) AS n_rows, 4 AS n_columns, CAST(NULL AS INTEGER) AS first_year,
       CAST(NULL AS INTEGER) AS last_year FROM countries
UNION ALL SELECT 'conflicts', count(*), 14, min(Year), max(Year) FROM conflicts
UNION ALL SELECT 'trade', count(*), 9, min(year), max(year) FROM trade_flows
UNION ALL SELECT 'alliances', count(*), 12, min(year), max(year) FROM alliance_years
