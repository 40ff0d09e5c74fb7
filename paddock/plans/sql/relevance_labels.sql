-- Graded relevance for ranking.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id,
    CAST(coalesce(least(greatest(field_size - result, 0), 31), 0) AS INTEGER) AS rel
FROM t
