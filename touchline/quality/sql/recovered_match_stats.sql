-- uses: valid_matches, aliased_stats
WITH games AS (
    SELECT match_id, league, game_datetime::DATE AS game_date, home_team, away_team
    FROM valid_matches
), offers AS (
    SELECT game_date AS stats_date, home_team AS stats_home_team, away_team AS stats_away_team,
           home_alias, away_alias, max(COLUMNS('.+_team_.+')) AS "\0"
    FROM (SELECT * FROM aliased_stats WHERE game_date IS NOT NULL
          QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_date, home_team, away_team))
    GROUP BY game_date, home_team, away_team, home_alias, away_alias
), appearances AS (
    SELECT team, count(*) AS matches FROM games, unnest([home_team, away_team]) sides(team) GROUP BY team
), exact AS (
    SELECT * FROM games JOIN offers
        ON stats_date = game_date
       AND home_team IN (stats_home_team, home_alias) AND away_team IN (stats_away_team, away_alias)
), near AS (
    SELECT g.*, rule, trust, o.* EXCLUDE (home_alias, away_alias),
           if(rule = 'same_hosts', away_team, home_team) AS ours,
           CASE rule WHEN 'same_hosts' THEN [stats_away_team, away_alias]
                     WHEN 'same_visitors' THEN [stats_home_team, home_alias] END AS theirs
    FROM (SELECT * FROM games ANTI JOIN exact USING (match_id)) g,
         (SELECT * FROM offers ANTI JOIN exact USING (stats_date, stats_home_team, stats_away_team)) o,
         (VALUES (0, 'day_early', -1), (1, 'day_late', 1), (2, 'same_hosts', 0),
                 (3, 'same_visitors', 0)) rules(trust, rule, days)
    WHERE stats_date = game_date + days
      AND (home_alias = home_team OR rule = 'same_visitors')
      AND (away_alias = away_team OR rule = 'same_hosts')
    QUALIFY count(*) OVER (PARTITION BY rule, match_id) = 1
        AND count(*) OVER (PARTITION BY rule, stats_date, stats_home_team, stats_away_team) = 1
), counted AS (
    SELECT * REPLACE (
        (SELECT matches FROM appearances WHERE team = near.ours) AS ours,
        (SELECT max(matches) FROM appearances WHERE list_contains(near.theirs, team)) AS theirs)
    FROM near
), best AS (
    SELECT * EXCLUDE (trust, ours, theirs) FROM counted
    WHERE theirs IS NULL OR ours < 3 AND theirs >= 3
    QUALIFY trust = min(trust) OVER (PARTITION BY match_id)
)
SELECT * FROM best QUALIFY count(*) OVER (PARTITION BY stats_date, stats_home_team, stats_away_team) = 1
