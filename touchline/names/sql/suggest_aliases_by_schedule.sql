-- uses: unmatched_team_names, aliased_stats, valid_matches
WITH ballots AS (
    SELECT s.home_team AS raw_name, m.home_team AS team, match_id
    FROM aliased_stats s JOIN valid_matches m
        ON m.game_datetime::DATE = s.game_date AND m.away_team = s.away_alias
    UNION
    SELECT s.away_team, m.away_team, match_id
    FROM aliased_stats s JOIN valid_matches m
        ON m.game_datetime::DATE = s.game_date AND m.home_team = s.home_alias
), counted AS (
    SELECT raw_name, team AS suggested_team, count(*) AS votes FROM ballots
    WHERE raw_name IN (SELECT raw_name FROM unmatched_team_names WHERE feed = 'stats') GROUP BY ALL
)
SELECT *, (sum(votes) OVER (PARTITION BY raw_name))::BIGINT AS total_votes FROM counted
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY votes DESC, suggested_team) = 1
