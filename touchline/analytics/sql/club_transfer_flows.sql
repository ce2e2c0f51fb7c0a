-- uses: valuation_history
WITH flows AS (
    SELECT earlier.team AS from_team, later.team AS to_team, count(*) AS moves,
           count(DISTINCT later.player_id) AS players, sum(later.market_value_in_eur) AS moved_value,
           min(later.valuation_date) AS first_move, max(later.valuation_date) AS last_move
    FROM valuation_history earlier JOIN valuation_history later
        ON later.player_id = earlier.player_id AND later.valuation_no = earlier.valuation_no + 1
    WHERE earlier.team <> later.team GROUP BY ALL
)
SELECT f.*, coalesce(back.moves, 0) AS reverse_moves
FROM flows f LEFT JOIN flows back ON back.from_team = f.to_team AND back.to_team = f.from_team
