-- uses: team_matches, valuation_history
SELECT match_id, venue, t.team, count(player_id) AS squad_size,
       list_avg(max(market_value_in_eur, 23)) AS avg_squad_value
FROM (SELECT *, game_datetime::DATE AS day FROM team_matches) t
LEFT JOIN valuation_history v
    ON v.team = t.team AND valuation_date < day AND valuation_date + 365 >= day
   AND coalesce(next_date, 'infinity') >= day
GROUP BY match_id, venue, t.team
