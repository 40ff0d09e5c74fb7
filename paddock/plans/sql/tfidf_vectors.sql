-- Each card's term counts times idf over the vocabulary, scaled to unit length.
WITH cards AS ({{race_cards_fragment}}),
vocab AS ({{tfidf_vocabulary_fragment}}),
toks AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tk FROM cards),
terms AS (
    SELECT doc_id, unnest(tk) AS term FROM toks
    UNION ALL
    SELECT doc_id, unnest(list_transform(generate_series(1, len(tk) - 1), lambda i: tk[i] || ' ' || tk[i + 1])) AS term
    FROM toks WHERE len(tk) > 1
),
raw AS (
    SELECT t.doc_id, t.term, count(*) * any_value(v.idf) AS w
    FROM terms t JOIN vocab v ON t.term = v.term
    GROUP BY t.doc_id, t.term
)
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight
FROM raw
