WITH present AS (
    SELECT league, date AS date_text, home_team, away_team, fetched_at,
           CASE WHEN isfinite(COLUMNS('.+_team_.+')) THEN COLUMNS('.+_team_.+') END AS "\0"
    FROM match_stats
), flagged AS (
    SELECT league, date_text, home_team, away_team, fetched_at,
           (least(*COLUMNS('.+_team_.+')) < 0) IS TRUE AS negative_measure,
           (home_team_shotsontarget > home_team_shots OR away_team_shotsontarget > away_team_shots)
               IS TRUE AS too_many_on_target,
           (home_team_possession + away_team_possession NOT BETWEEN 99 AND 101) IS TRUE AS possession_off,
           list_count([*COLUMNS('.+_team_.+')]) = 0 AS no_measures
    FROM present
)
SELECT * FROM flagged WHERE negative_measure OR too_many_on_target OR possession_off OR no_measures
