-- uses: result_partners
SELECT league, season, count(*) AS result_rows, count(*) FILTER (stats_rows > 0) AS with_stats,
       count(*) FILTER (home_values > 0) AS with_home_value,
       count(*) FILTER (away_values > 0) AS with_away_value,
       count(*) FILTER (least(stats_rows, home_values, away_values) > 0) AS fully_enriched
FROM result_partners GROUP BY league, season
