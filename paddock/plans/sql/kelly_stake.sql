-- Quarter-Kelly stake capped at 10%.
WITH t AS ({{priced_table}})
SELECT race_id, horse_no, horse_id, model_prob AS p, win_odds, kelly_stake FROM t
