-- needs: state_year_totals
SELECT * FROM state_year_totals
