-- Feed outcomes: non-positive results blanked, win flag derived.
WITH f AS (SELECT *, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS pat FROM runner_feed),
p AS (
    SELECT
        CASE WHEN regexp_matches(trim(raceId), pat) THEN TRY_CAST(trim(raceId) AS DOUBLE) END AS race_id,
        CASE WHEN regexp_matches(trim(horseId), pat) THEN TRY_CAST(trim(horseId) AS DOUBLE) END AS horse_id,
        CASE WHEN regexp_matches(trim(result), pat) THEN TRY_CAST(trim(result) AS DOUBLE) END AS result,
        received_at
    FROM f
),
t AS (
    SELECT CASE WHEN race_id = floor(race_id) THEN CAST(race_id AS BIGINT) END AS race_id,
        CASE WHEN horse_id = floor(horse_id) THEN CAST(horse_id AS BIGINT) END AS horse_id,
        CASE WHEN result = floor(result) AND result > 0 THEN CAST(result AS BIGINT) END AS result, received_at
    FROM p
)
SELECT race_id, horse_id, result, CAST(CASE WHEN result = 1 THEN 1 ELSE 0 END AS INTEGER) AS won, received_at FROM t
