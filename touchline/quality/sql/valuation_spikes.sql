-- uses: valuation_history
SELECT v.player_id, v.valuation_date, v.team, v.market_value_in_eur, v.previous_value,
       n.market_value_in_eur AS next_value,
       CASE WHEN v.market_value_in_eur >= 5 * v.previous_value
             AND v.market_value_in_eur >= 5 * n.market_value_in_eur THEN 'up'
            WHEN v.previous_value >= 5 * v.market_value_in_eur
             AND n.market_value_in_eur >= 5 * v.market_value_in_eur THEN 'down' END AS direction
FROM valuation_history v
JOIN valuation_history n ON n.player_id = v.player_id AND n.valuation_date = v.next_date
WHERE direction IS NOT NULL
