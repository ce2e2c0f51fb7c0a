-- uses: team_matches
SELECT match_id, venue, team, (count(*) OVER recent)::INTEGER AS form_matches,
       coalesce(sum(points) OVER recent, 0)::BIGINT AS form_points,
       coalesce(sum(goals_for) OVER recent, 0)::BIGINT AS form_goals_for,
       coalesce(sum(goals_against) OVER recent, 0)::BIGINT AS form_goals_against,
       avg(xg_for) OVER recent AS form_xg_for, avg(xg_against) OVER recent AS form_xg_against,
       concat(lag(letter, 5) OVER played, lag(letter, 4) OVER played, lag(letter, 3) OVER played,
              lag(letter, 2) OVER played, lag(letter, 1) OVER played) AS form_text,
       (game_datetime::DATE - lag(game_datetime::DATE) OVER played)::INTEGER AS rest_days
FROM (SELECT *, CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS letter FROM team_matches)
WINDOW played AS (PARTITION BY team ORDER BY game_datetime, match_id),
       recent AS (PARTITION BY team ORDER BY game_datetime, match_id
                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
