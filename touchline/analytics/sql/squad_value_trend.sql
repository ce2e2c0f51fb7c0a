-- uses: squad_values_merged
WITH dated AS (
    SELECT *, regexp_extract(season, '^-?\d+')::BIGINT AS start_year FROM squad_values_merged
)
SELECT v.season, v.team, v.avg_squad_value, p.avg_squad_value AS previous_value,
       CASE WHEN p.avg_squad_value > 0 THEN v.avg_squad_value / p.avg_squad_value END AS growth_factor,
       median(v.avg_squad_value) OVER (PARTITION BY v.season) AS season_median,
       rank() OVER (PARTITION BY v.season ORDER BY v.avg_squad_value DESC) AS season_rank
FROM dated v LEFT JOIN dated p ON p.team = v.team AND p.start_year = v.start_year - 1
