-- Book sum, overround and priced runners per race.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, coalesce(sum(1.0e0 / win_odds), 0.0e0) AS booksum,
    (coalesce(sum(1.0e0 / win_odds), 0.0e0) - 1) * 100 AS overround_pct,
    count(win_odds) AS priced_runners
FROM t GROUP BY race_id
