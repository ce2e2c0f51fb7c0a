-- Every name that the results use for a team.
SELECT DISTINCT name FROM (SELECT unnest([h.title, a.title]) AS name FROM match_results)
WHERE name IS NOT NULL
