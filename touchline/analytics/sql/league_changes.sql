-- uses: league_table, squad_values_merged
WITH main AS (
    SELECT team, season, regexp_extract(season, '^-?\d+')::BIGINT AS start_year, league,
           points / played AS per_match, avg_squad_value
    FROM league_table LEFT JOIN squad_values_merged USING (season, team)
    QUALIFY row_number() OVER (PARTITION BY team, season ORDER BY played DESC, league) = 1
)
SELECT later.team, later.season, earlier.league AS from_league, later.league AS to_league,
       earlier.per_match AS points_per_match_before, later.per_match AS points_per_match_after,
       earlier.avg_squad_value AS value_before, later.avg_squad_value AS value_after
FROM main later JOIN main earlier
    ON earlier.team = later.team AND earlier.start_year = later.start_year - 1
WHERE earlier.league <> later.league
