-- Raw implied probability.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, win_odds, CASE WHEN win_odds > 1 THEN 1.0e0 / win_odds END AS implied_prob FROM t
