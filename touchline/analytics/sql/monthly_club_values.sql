-- uses: valuation_history
WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(valuation_date))::TIMESTAMP,
                                           max(valuation_date)::TIMESTAMP, INTERVAL 1 MONTH))) AS month_end
    FROM valuation_history
)
SELECT month_end, team, count(*) AS players, sum(market_value_in_eur) AS total_value,
       median(market_value_in_eur) AS median_value, max(market_value_in_eur) AS top_value
FROM valuation_history JOIN months
    ON month_end BETWEEN valuation_date AND least(valuation_date + 365, next_date - 1)
GROUP BY month_end, team
