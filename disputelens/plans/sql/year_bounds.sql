-- needs: conflicts
SELECT min(Year) AS Year_Min, max(Year) AS Year_Max FROM conflicts
