-- uses: team_matches
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY game_datetime, match_id) AS match_no,
           count(*) OVER (PARTITION BY team) AS all_matches
    FROM team_matches
), hits AS (
    SELECT *, match_no - row_number() OVER (PARTITION BY team, streak_kind ORDER BY match_no) AS run_no
    FROM (SELECT *, unnest(['win', 'unbeaten', 'winless', 'clean_sheet']) AS streak_kind,
                 unnest([points = 3, points > 0, points < 3, goals_against = 0]) AS holds
          FROM numbered)
    WHERE holds
), runs AS (
    SELECT team, streak_kind, run_no, count(*) AS length, min(game_datetime) AS run_start,
           max(game_datetime) AS run_end, bool_or(match_no = all_matches) AS is_current
    FROM hits GROUP BY team, streak_kind, run_no
)
SELECT team, streak_kind, length AS longest_run, run_start, run_end,
       max(if(is_current, length, 0)) OVER (PARTITION BY team, streak_kind) AS current_run
FROM runs QUALIFY row_number() OVER (PARTITION BY team, streak_kind ORDER BY length DESC, run_no) = 1
