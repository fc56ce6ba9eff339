-- needs: countries
SELECT StateAbb, CCode, StateNme, iso3 FROM countries
