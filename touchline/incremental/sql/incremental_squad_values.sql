-- uses: read_valuation_files, season_bounds, player_peak_values, club_squad_values
WITH landed AS (
    SELECT season, current_club_name, player_id, market_value_in_eur
    FROM read_valuation_files v
    ASOF JOIN (SELECT max(season) AS season, game_datetime_min AS season_start
               FROM season_bounds WHERE game_datetime_min IS NOT NULL GROUP BY season_start) s
        ON v.valued_at >= s.season_start
    WHERE player_id IS NOT NULL AND current_club_name IS NOT NULL
), peaks AS (
    SELECT season, current_club_name, player_id, max(peak_value) AS peak, bool_or(is_new) AS is_new
    FROM (SELECT *, false AS is_new FROM player_peak_values UNION ALL SELECT *, true FROM landed)
    GROUP BY ALL
), squads AS (
    SELECT season, current_club_name, bool_or(is_new) AS touched,
           CASE WHEN count(peak) >= least(23, count(*)) THEN list_avg(max(peak, 23)) END AS value_after
    FROM peaks GROUP BY ALL
)
SELECT season, current_club_name, coalesce(a.team, current_club_name) AS team,
       b.avg_squad_value AS value_before, value_after, touched
FROM squads LEFT JOIN club_squad_values b USING (season, current_club_name)
LEFT JOIN team_aliases a ON a.feed = 'valuations' AND a.raw_name = current_club_name
