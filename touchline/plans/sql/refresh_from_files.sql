-- uses: latest_result_files, read_stats_files, read_valuation_files, read_fixture_files
WITH results AS (
    SELECT season_year || '-' || (season_year::BIGINT + 1) AS season, game_datetime,
           game_datetime::DATE AS game_date, strftime(game_datetime, '%H:%M:%S') AS game_time,
           home_team, away_team, home_team_goals, away_team_goals, home_team_xg, away_team_xg
    FROM latest_result_files r
    WHERE EXISTS (SELECT 1 FROM league_config c
                  WHERE c.league = r.league AND list_contains(c.seasons, r.season_year))
), stats AS (
    SELECT s.* EXCLUDE (file_id, league)
               REPLACE (coalesce(h.team, home_team) AS home_team, coalesce(a.team, away_team) AS away_team)
    FROM read_stats_files s
    LEFT JOIN team_aliases h ON h.feed = 'stats' AND h.raw_name = s.home_team
    LEFT JOIN team_aliases a ON a.feed = 'stats' AND a.raw_name = s.away_team
    WHERE league IN (SELECT stats_league FROM league_config)
), starts AS (
    SELECT max(season) AS season, season_start
    FROM (SELECT season, min(game_datetime) AS season_start FROM results GROUP BY season)
    WHERE season_start IS NOT NULL GROUP BY season_start
), peaks AS (
    SELECT season, current_club_name, player_id, max(market_value_in_eur) AS peak
    FROM read_valuation_files v ASOF JOIN starts s ON v.valued_at >= s.season_start
    WHERE player_id IS NOT NULL AND current_club_name IS NOT NULL GROUP BY ALL
), squads AS (
    SELECT season, coalesce(a.team, current_club_name) AS team,
           CASE WHEN count(peak) >= least(23, count(*)) THEN list_avg(max(peak, 23)) END AS worth
    FROM peaks LEFT JOIN team_aliases a ON a.feed = 'valuations' AND a.raw_name = current_club_name
    GROUP BY season, current_club_name, a.team
), fixtures AS (
    SELECT first_value(left(season_start_date, 4) || '-' || left(season_end_date, 4)) OVER listed AS season,
           game_datetime, game_datetime::DATE AS game_date,
           strftime(game_datetime, '%H:%M:%S') AS game_time,
           coalesce(h.team, f.home_team) AS home_team, coalesce(a.team, f.away_team) AS away_team
    FROM read_fixture_files f
    LEFT JOIN team_aliases h ON h.feed = 'fixtures' AND h.raw_name = f.home_team
    LEFT JOIN team_aliases a ON a.feed = 'fixtures' AND a.raw_name = f.away_team
    WHERE status = 'SCHEDULED' AND file_id IN (
        SELECT file_id FROM landed_files WHERE feed = 'fixtures'
        QUALIFY row_number() OVER (PARTITION BY league ORDER BY fetched_at DESC, file_id DESC) = 1)
    WINDOW listed AS (PARTITION BY file_id ORDER BY entry_no)
    QUALIFY matchday = first_value(matchday) OVER listed
), games AS (
    SELECT 'match_data' AS table_name, r.*, s.* EXCLUDE (game_date, home_team, away_team)
    FROM results r
    LEFT JOIN stats s
        ON s.game_date = r.game_date
       AND s.home_team IS NOT DISTINCT FROM r.home_team AND s.away_team IS NOT DISTINCT FROM r.away_team
    UNION ALL BY NAME
    SELECT 'unplayed_games' AS table_name, * FROM fixtures
)
SELECT g.*, h.worth AS home_team_avg_squad_value, a.worth AS away_team_avg_squad_value
FROM games g
LEFT JOIN squads h ON h.season = g.season AND h.team = g.home_team
LEFT JOIN squads a ON a.season = g.season AND a.team = g.away_team
