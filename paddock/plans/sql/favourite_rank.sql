-- Market rank within the race, shortest odds first; ties share the lowest rank.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, win_odds,
    CASE WHEN win_odds IS NOT NULL THEN rank() OVER (PARTITION BY race_id ORDER BY win_odds ASC NULLS LAST) END AS mkt_fav_rank
FROM t
