-- Weight and rating minus the race mean.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id,
    actual_weight - avg(actual_weight) OVER (PARTITION BY race_id) AS weight_vs_field,
    horse_rating - avg(horse_rating) OVER (PARTITION BY race_id) AS rating_vs_field
FROM t
