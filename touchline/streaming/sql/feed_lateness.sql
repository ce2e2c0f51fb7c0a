-- uses: typed_results
SELECT league, date_trunc('week', game_datetime)::DATE AS week_start, count(*) AS deliveries,
       count(*) FILTER (fetched_at::DATE - game_datetime::DATE > 2) AS late_deliveries,
       max(fetched_at::DATE - game_datetime::DATE)::INTEGER AS max_delay_days
FROM typed_results WHERE game_datetime IS NOT NULL GROUP BY ALL
