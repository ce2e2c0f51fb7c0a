SELECT league, season_year, coalesce(found.result_rows, 0) AS result_rows,
       CASE WHEN found.result_rows IS NULL THEN 'no_results'
            WHEN is_configured THEN 'loaded' ELSE 'not_configured' END AS verdict,
       coalesce(league IN (SELECT c.league FROM league_config c
                           WHERE c.stats_league IN (SELECT s.league FROM match_stats s)), false)
           AS has_stats_title
FROM (SELECT league, season_year, count(*) AS result_rows FROM match_results GROUP BY ALL) found
FULL JOIN (SELECT DISTINCT league, unnest(seasons) AS season_year, true AS is_configured
           FROM league_config) wanted USING (league, season_year)
WHERE league IS NOT NULL AND season_year IS NOT NULL
