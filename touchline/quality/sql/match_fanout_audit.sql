-- uses: result_partners, match_data
WITH games AS (
    SELECT season, game_date, home_team, away_team, count(*) AS result_rows,
           stats_rows, home_value_rows, away_value_rows
    FROM result_partners GROUP BY ALL
), published AS (
    SELECT season, game_date, home_team, away_team, count(*) AS output_rows
    FROM match_data GROUP BY ALL HAVING count(*) > 1
)
SELECT g.*, p.output_rows
FROM games g JOIN published p
    ON p.season = g.season AND p.game_date IS NOT DISTINCT FROM g.game_date
   AND p.home_team IS NOT DISTINCT FROM g.home_team AND p.away_team IS NOT DISTINCT FROM g.away_team
