-- Train before the date at row floor(n * 0.7) in date order (nulls last), test from it.
WITH t AS ({{cleaned_runner_table}}),
cut AS (
    SELECT date AS cut_date FROM (
        SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) - 1 AS pos, count(*) OVER () AS n FROM t
    ) WHERE pos = floor(n * 0.7e0)
)
SELECT race_id, horse_no, horse_id, date, cut_date,
    CASE WHEN date IS NULL OR cut_date IS NULL THEN NULL WHEN date < cut_date THEN 'train' ELSE 'test' END AS split
FROM t CROSS JOIN cut
