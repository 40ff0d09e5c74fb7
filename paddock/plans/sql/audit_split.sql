-- Chronology, non-emptiness and race-disjointness of the 70% split.
WITH t AS ({{cleaned_runner_table}}),
cut AS (
    SELECT date AS cut_date FROM (
        SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) - 1 AS pos, count(*) OVER () AS n FROM t
    ) WHERE pos = floor(n * 0.7e0)
),
s AS (
    SELECT race_id, date, CASE WHEN date < cut_date THEN 'train' ELSE 'test' END AS split
    FROM t CROSS JOIN cut WHERE date IS NOT NULL AND cut_date IS NOT NULL
),
a AS (
    SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
        max(date) FILTER (WHERE split = 'train') AS train_max_date, min(date) FILTER (WHERE split = 'test') AS test_min_date
    FROM s
),
b AS (SELECT count(*) AS shared_races FROM (SELECT race_id FROM s GROUP BY race_id HAVING count(DISTINCT split) > 1))
SELECT train_rows, test_rows, train_max_date, test_min_date, shared_races,
    (train_rows > 0 AND test_rows > 0 AND coalesce(train_max_date <= test_min_date, false) AND shared_races = 0) AS passed
FROM a CROSS JOIN b
