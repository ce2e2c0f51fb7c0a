-- uses: league_table, squad_values_merged
WITH teams AS (
    SELECT league, season, team, avg_squad_value, ln(greatest(avg_squad_value, 1e-300)) AS x,
           points / played AS y
    FROM league_table JOIN squad_values_merged USING (season, team) WHERE avg_squad_value > 0
), lines AS (
    SELECT league, season, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           CASE WHEN min(y) < max(y) THEN corr(y, x) END AS correlation
    FROM teams GROUP BY league, season HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT league, season, team, avg_squad_value, y AS points_per_match,
       intercept + slope * x AS fitted_points_per_match, correlation
FROM teams LEFT JOIN lines USING (league, season)
