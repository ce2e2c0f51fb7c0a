-- Form is the logarithm of a mean over the usual 1.4, with four usual matches added to the mean
-- and no figure counting as more than 8.4.
-- uses: valid_matches, team_matches, squad_value_at_kickoff
WITH earlier AS (
    SELECT t.match_id, t.venue, t.game_datetime::DATE - e.game_datetime::DATE AS age,
           CASE WHEN e.goals_for >= 0 THEN least(e.goals_for::DOUBLE, 8.4) END AS gf,
           CASE WHEN e.goals_against >= 0 THEN least(e.goals_against::DOUBLE, 8.4) END AS ga,
           CASE WHEN e.xg_for >= 0 THEN least(e.xg_for, 8.4) END AS xf,
           CASE WHEN e.xg_against >= 0 THEN least(e.xg_against, 8.4) END AS xa
    FROM team_matches t
    LEFT JOIN team_matches e ON e.team = t.team AND e.game_datetime::DATE < t.game_datetime::DATE
), by_horizon AS (
    SELECT match_id, venue, days,
           ln((coalesce(sum(COLUMNS('^[gx][fa]$')) FILTER (age <= days), 0) / 1.4 + 4)
              / (count(COLUMNS('^[gx][fa]$')) FILTER (age <= days) + 4)) AS "\0"
    FROM (SELECT *, unnest([180, 730]) AS days FROM earlier)
    GROUP BY match_id, venue, days
), sides AS (
    SELECT match_id, venue,
           near.gf AS goals_for_180, far.gf AS goals_for_730,
           near.ga AS goals_against_180, far.ga AS goals_against_730,
           near.xf AS xg_for_180, far.xf AS xg_for_730,
           near.xa AS xg_against_180, far.xa AS xg_against_730, avg_squad_value
    FROM by_horizon near
    JOIN by_horizon far USING (match_id, venue)
    JOIN squad_value_at_kickoff USING (match_id, venue)
    WHERE near.days = 180 AND far.days = 730
)
SELECT *
FROM valid_matches
JOIN (SELECT match_id, COLUMNS('^(goals|xg|avg)_.+') AS "home_team_\0" FROM sides
      WHERE venue = 'home') USING (match_id)
JOIN (SELECT match_id, COLUMNS('^(goals|xg|avg)_.+') AS "away_team_\0" FROM sides
      WHERE venue = 'away') USING (match_id)
