-- Fair market probabilities from the current odds of every streamed runner.
WITH f AS ({{runner_feed_clean}}),
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, horse_id ORDER BY received_at DESC, win_odds ASC NULLS LAST) AS rn
        FROM f
    ) WHERE rn = 1
)
SELECT race_id, horse_id, win_odds,
    coalesce((1.0e0 / win_odds) / sum(1.0e0 / win_odds) OVER (PARTITION BY race_id), 0.0e0) AS fair_market_prob
FROM cur
