-- uses: known_names
WITH RECURSIVE links AS (
    SELECT raw_name AS one, team AS other FROM team_aliases
    UNION SELECT team, raw_name FROM team_aliases
), reached(team_name, member) AS (
    SELECT name, name FROM (SELECT name FROM known_names UNION SELECT one FROM links)
    UNION
    SELECT team_name, other FROM reached JOIN links ON one = member
)
SELECT team_name, min(member) AS cluster_name, count(*) AS cluster_size, count(name) AS result_names
FROM reached LEFT JOIN known_names ON name = member GROUP BY team_name
