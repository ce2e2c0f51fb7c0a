-- uses: measured_sides
SELECT league, season, team, count(*) AS played, avg(shots) AS avg_shots,
       avg(on_target) AS avg_on_target, avg(possession) AS avg_possession, avg(fouls) AS avg_fouls,
       avg(offside) AS avg_offside, avg(shots_against) AS avg_shots_against,
       sum(goals) / nullif(sum(shots), 0) AS goals_per_shot,
       sum(xg) / nullif(sum(shots) FILTER (xg IS NOT NULL), 0) AS xg_per_shot
FROM measured_sides GROUP BY league, season, team
