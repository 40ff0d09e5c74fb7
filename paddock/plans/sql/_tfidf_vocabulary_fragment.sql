-- The vocabulary: the 4,096 most frequent unigram and bigram terms of the race cards with smoothed idf.
WITH cards AS ({{race_cards_fragment}}),
toks AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tk FROM cards),
terms AS (
    SELECT doc_id, unnest(tk) AS term FROM toks
    UNION ALL
    SELECT doc_id, unnest(list_transform(generate_series(1, len(tk) - 1), lambda i: tk[i] || ' ' || tk[i + 1])) AS term
    FROM toks WHERE len(tk) > 1
),
stats AS (SELECT term, count(*) AS count, count(DISTINCT doc_id) AS df FROM terms GROUP BY term),
n AS (SELECT count(*) AS n FROM cards)
SELECT term, count, df, ln((1.0e0 + n) / (1.0e0 + df)) + 1 AS idf
FROM (SELECT * FROM stats ORDER BY count DESC, term ASC LIMIT 4096), n
