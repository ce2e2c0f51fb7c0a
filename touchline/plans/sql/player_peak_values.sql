-- uses: valuation_seasons
SELECT season, current_club_name, player_id, max(market_value_in_eur) AS peak_value
FROM valuation_seasons
WHERE season IS NOT NULL AND current_club_name IS NOT NULL AND player_id IS NOT NULL
GROUP BY season, current_club_name, player_id
