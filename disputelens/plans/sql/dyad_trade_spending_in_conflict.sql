-- needs: conflict_pairs, iso_pair_trade, spending
SELECT p.Conflict_ID, p.state_lo, p.state_hi, p.Year, t.trade, sl.spending AS spending_lo, sh.spending AS spending_hi
FROM (SELECT DISTINCT Conflict_ID, state_lo, state_hi, Year FROM conflict_pairs) p
LEFT JOIN iso_pair_trade t ON t.iso_lo = p.state_lo AND t.iso_hi = p.state_hi AND t.year = p.Year
LEFT JOIN spending sl ON sl.iso3 = p.state_lo AND sl.year = p.Year
LEFT JOIN spending sh ON sh.iso3 = p.state_hi AND sh.year = p.Year
