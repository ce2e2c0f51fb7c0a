-- uses: upsert_results, typed_stats, read_stats_files, read_valuation_files
-- uses: season_bounds, player_peak_values
WITH matches AS (
    SELECT match_id, league, season_year || '-' || (season_year::BIGINT + 1) AS season, game_datetime,
           home_team, away_team, home_team_goals, away_team_goals, home_team_xg, away_team_xg
    FROM upsert_results
    WHERE game_datetime IS NOT NULL AND home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL
      AND home_team <> '' AND away_team <> '' AND home_team <> away_team
), stats AS (
    SELECT s.*, coalesce(h.team, s.home_team) AS home_alias, coalesce(a.team, s.away_team) AS away_alias
    FROM (SELECT * FROM typed_stats UNION ALL BY NAME
          SELECT * FROM read_stats_files JOIN (SELECT file_id, fetched_at FROM landed_files) USING (file_id)) s
    LEFT JOIN team_aliases h ON h.feed = 'stats' AND h.raw_name = s.home_team
    LEFT JOIN team_aliases a ON a.feed = 'stats' AND a.raw_name = s.away_team
), fitting AS (
    SELECT m.match_id, s.*
    FROM matches m JOIN stats s
        ON s.game_date = m.game_datetime::DATE
       AND m.home_team IN (s.home_team, s.home_alias) AND m.away_team IN (s.away_team, s.away_alias)
    QUALIFY s.fetched_at = max(s.fetched_at) OVER (PARTITION BY m.match_id)
), highest AS (
    SELECT match_id, max(COLUMNS('.+_team_.+')) AS "\0" FROM fitting GROUP BY match_id
), landed AS (
    SELECT season, current_club_name, player_id, market_value_in_eur
    FROM read_valuation_files v
    ASOF JOIN (SELECT max(season) AS season, game_datetime_min AS season_start
               FROM season_bounds WHERE game_datetime_min IS NOT NULL GROUP BY season_start) s
        ON v.valued_at >= s.season_start
    WHERE player_id IS NOT NULL AND current_club_name IS NOT NULL
), peaks AS (
    SELECT season, coalesce(a.team, current_club_name) AS team, player_id, max(peak_value) AS peak
    FROM (SELECT * FROM player_peak_values UNION ALL SELECT * FROM landed)
    LEFT JOIN team_aliases a ON a.feed = 'valuations' AND a.raw_name = current_club_name
    WHERE peak_value IS NOT NULL GROUP BY ALL
), squads AS (
    SELECT season, team, list_avg(max(peak, 23)) AS squad_value FROM peaks GROUP BY ALL
)
SELECT m.*, s.match_id IS NOT NULL AS has_stats, s.* EXCLUDE (match_id),
       h.squad_value AS home_team_avg_squad_value, a.squad_value AS away_team_avg_squad_value
FROM matches m LEFT JOIN highest s ON s.match_id = m.match_id
LEFT JOIN squads h ON h.season = m.season AND h.team = m.home_team
LEFT JOIN squads a ON a.season = m.season AND a.team = m.away_team
