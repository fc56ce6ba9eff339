-- needs: trade
SELECT * FROM trade
