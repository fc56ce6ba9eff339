-- needs: iso_pair_trade, conflict_pairs, iso_codes
SELECT DISTINCT 'trade' AS relation, iso_lo AS state_lo, iso_hi AS state_hi, year FROM iso_pair_trade WHERE has_figure
UNION
SELECT DISTINCT 'conflict', state_lo, state_hi, Year FROM conflict_pairs
UNION
SELECT DISTINCT 'alliance', least(a.iso3, b.iso3), greatest(a.iso3, b.iso3), y.year
FROM alliance_years y JOIN iso_codes a ON y.ccode1 = a.CCode JOIN iso_codes b ON y.ccode2 = b.CCode
WHERE a.iso3 <> b.iso3
