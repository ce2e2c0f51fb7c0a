-- uses: typed_valuations, season_bounds
SELECT player_id, valued_at, market_value_in_eur, current_club_name, season, season_start
FROM typed_valuations v
ASOF LEFT JOIN (SELECT max(season) AS season, game_datetime_min AS season_start
                FROM season_bounds WHERE game_datetime_min IS NOT NULL GROUP BY season_start) s
    ON v.valued_at >= s.season_start
