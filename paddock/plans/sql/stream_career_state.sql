-- Horse career totals from the latest settled version of every runner.
WITH f AS ({{runner_feed_clean}}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, horse_id ORDER BY received_at DESC, result ASC) AS rn
        FROM f WHERE result IS NOT NULL
    ) WHERE rn = 1
)
SELECT horse_id, count(*) AS starts, count(*) FILTER (WHERE result = 1) AS wins,
    count(*) FILTER (WHERE result BETWEEN 1 AND 3) AS places
FROM latest GROUP BY horse_id
