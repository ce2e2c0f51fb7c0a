-- uses: player_peak_values
SELECT season, current_club_name,
       row_number() OVER (PARTITION BY season, current_club_name
                          ORDER BY peak_value DESC NULLS LAST, player_id)::INTEGER AS squad_rank,
       player_id, peak_value
FROM player_peak_values QUALIFY squad_rank <= 23
