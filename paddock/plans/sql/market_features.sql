-- Log odds and raw implied probability from max(odds, 1.01).
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, win_odds,
    CASE WHEN win_odds IS NOT NULL THEN ln(greatest(win_odds, 1.01e0)) END AS log_win_odds,
    CASE WHEN win_odds IS NOT NULL THEN 1.0e0 / greatest(win_odds, 1.01e0) END AS mkt_implied_raw
FROM t
