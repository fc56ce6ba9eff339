-- needs: conflicts
SELECT * FROM conflicts WHERE Year >= 1990 AND Fatality_Level >= 3
