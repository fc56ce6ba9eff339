-- needs: conflicts
SELECT Conflict_ID, min(Year) AS First_Year FROM conflicts GROUP BY Conflict_ID
