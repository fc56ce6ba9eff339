-- needs: state_view
SELECT * FROM state_view
