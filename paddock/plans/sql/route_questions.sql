-- The route of each question by keyword rules.
WITH q AS (
    SELECT question_id, lower(text) AS t,
        TRY_CAST(nullif(regexp_extract(lower(text), 'race\s+([0-9]+)', 1), '') AS BIGINT) AS race_id,
        coalesce(list_transform(regexp_extract_all(lower(text), 'horse\s+([0-9]+)', 1), lambda x: TRY_CAST(x AS BIGINT)), []) AS horse_ids
    FROM (
        SELECT question_id, text, row_number() OVER (
            PARTITION BY question_id ORDER BY asked_at NULLS LAST, text NULLS LAST) AS rn
        FROM questions
    ) WHERE rn = 1
)
SELECT question_id,
    CASE
        WHEN t IS NULL OR regexp_replace(t, '\s+', '', 'g') = '' THEN 'help'
        WHEN race_id IS NOT NULL AND len(horse_ids) >= 2 THEN 'compare'
        WHEN race_id IS NOT NULL AND (contains(t, 'summary') OR contains(t, 'summarise') OR contains(t, 'summarize')
                                      OR contains(t, 'preview') OR contains(t, 'brief')) THEN 'summary'
        WHEN contains(t, 'value') OR contains(t, 'overlay') OR contains(t, 'edge') OR contains(t, 'bet') OR contains(t, 'pick') THEN 'value'
        ELSE 'retrieval'
    END AS route,
    race_id, horse_ids
FROM q
