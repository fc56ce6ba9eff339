SELECT * FROM alliance_years
