-- uses: aliased_stats, current_listings, valid_matches
WITH coded AS (
    SELECT 'stats' AS feed, league AS code, game_date, home_alias AS home, away_alias AS away
    FROM aliased_stats
    UNION
    SELECT 'fixtures', competition, game_datetime::DATE, home_team, away_team FROM current_listings
), placed AS (
    SELECT feed, code, min(m.league) AS league
    FROM coded
    LEFT JOIN valid_matches m
        ON m.game_datetime::DATE = game_date AND m.home_team = home AND m.away_team = away
    WHERE code IS NOT NULL AND game_date IS NOT NULL AND home IS NOT NULL AND away IS NOT NULL
    GROUP BY feed, code, game_date, home, away
)
SELECT feed, code, (sum(count(*)) OVER (PARTITION BY feed, code))::BIGINT AS games,
       league, count(league) AS shared_games
FROM placed
GROUP BY feed, code, league
QUALIFY row_number() OVER (PARTITION BY feed, code ORDER BY count(league) DESC, league) = 1
