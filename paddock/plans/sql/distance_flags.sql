-- Sprint and route flags.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, distance,
    CAST(CASE WHEN distance <= 1200 THEN 1 ELSE 0 END AS INTEGER) AS is_sprint,
    CAST(CASE WHEN distance >= 1800 THEN 1 ELSE 0 END AS INTEGER) AS is_route
FROM t
