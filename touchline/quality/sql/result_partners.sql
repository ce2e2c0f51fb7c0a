-- Each cleaned result with the number of partners that it has in each lookup of match_data.
-- uses: configured_results, clean_match_stats, squad_values
SELECT league, season, game_date, home_team, away_team,
       (SELECT count(*) FROM clean_match_stats s
        WHERE s.game_date = r.game_date AND s.home_team IS NOT DISTINCT FROM r.home_team
          AND s.away_team IS NOT DISTINCT FROM r.away_team) AS stats_rows,
       (SELECT count(*) FROM squad_values v
        WHERE v.season = r.season AND v.team = r.home_team) AS home_value_rows,
       (SELECT count(*) FROM squad_values v
        WHERE v.season = r.season AND v.team = r.away_team) AS away_value_rows,
       (SELECT count(avg_squad_value) FROM squad_values v
        WHERE v.season = r.season AND v.team = r.home_team) AS home_values,
       (SELECT count(avg_squad_value) FROM squad_values v
        WHERE v.season = r.season AND v.team = r.away_team) AS away_values
FROM configured_results r
