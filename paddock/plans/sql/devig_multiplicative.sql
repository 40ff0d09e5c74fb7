-- Proportional de-vig within the race.
WITH t AS ({{cleaned_runner_table}}),
r AS (SELECT *, coalesce(1.0e0 / win_odds, 0.0e0) AS r FROM t)
SELECT race_id, horse_no, horse_id, win_odds,
    CASE WHEN sum(r) OVER (PARTITION BY race_id) > 0 THEN r / sum(r) OVER (PARTITION BY race_id) ELSE 0.0e0 END AS fair_market_prob
FROM r
