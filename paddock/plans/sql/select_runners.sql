-- Runners of the race each question names, narrowed to named horses.
WITH t AS ({{cleaned_runner_table}}),
q AS (
    SELECT question_id,
        TRY_CAST(regexp_extract(lower(text), 'race\s+([0-9]+)', 1) AS BIGINT) AS race_id,
        list_transform(regexp_extract_all(lower(text), 'horse\s+([0-9]+)', 1), lambda x: TRY_CAST(x AS BIGINT)) AS horse_ids
    FROM questions WHERE text IS NOT NULL
)
SELECT DISTINCT q.question_id, t.race_id, t.horse_no, t.horse_id
FROM q JOIN t ON q.race_id = t.race_id
WHERE len(q.horse_ids) = 0 OR list_contains(q.horse_ids, t.horse_id)
