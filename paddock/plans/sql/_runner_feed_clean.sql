-- The provider's runner feed renamed, parsed and cleaned, every version kept.
WITH f AS (
    SELECT *, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS pat FROM runner_feed
),
p AS (
    SELECT
        CASE WHEN regexp_matches(trim(raceId), pat) THEN TRY_CAST(trim(raceId) AS DOUBLE) END AS race_id,
        CASE WHEN regexp_matches(trim(horseNo), pat) THEN TRY_CAST(trim(horseNo) AS DOUBLE) END AS horse_no,
        CASE WHEN regexp_matches(trim(horseId), pat) THEN TRY_CAST(trim(horseId) AS DOUBLE) END AS horse_id,
        CASE WHEN regexp_matches(trim(jockeyId), pat) THEN TRY_CAST(trim(jockeyId) AS DOUBLE) END AS jockey_id,
        CASE WHEN regexp_matches(trim(trainerId), pat) THEN TRY_CAST(trim(trainerId) AS DOUBLE) END AS trainer_id,
        CASE WHEN regexp_matches(trim(draw), pat) THEN TRY_CAST(trim(draw) AS DOUBLE) END AS draw,
        CASE WHEN regexp_matches(trim(actualWeight), pat) THEN TRY_CAST(trim(actualWeight) AS DOUBLE) END AS actual_weight,
        CASE WHEN regexp_matches(trim(declaredWeight), pat) THEN TRY_CAST(trim(declaredWeight) AS DOUBLE) END AS declared_weight,
        CASE WHEN regexp_matches(trim(winOdds), pat) THEN TRY_CAST(trim(winOdds) AS DOUBLE) END AS win_odds,
        CASE WHEN regexp_matches(trim(placeOdds), pat) THEN TRY_CAST(trim(placeOdds) AS DOUBLE) END AS place_odds,
        CASE WHEN regexp_matches(trim(result), pat) THEN TRY_CAST(trim(result) AS DOUBLE) END AS result,
        CASE WHEN regexp_matches(trim(finishTime), pat) THEN TRY_CAST(trim(finishTime) AS DOUBLE) END AS finish_time,
        received_at
    FROM f
),
t AS (
    SELECT
        CASE WHEN race_id = floor(race_id) THEN CAST(race_id AS BIGINT) END AS race_id,
        CASE WHEN horse_no = floor(horse_no) THEN CAST(horse_no AS BIGINT) END AS horse_no,
        CASE WHEN horse_id = floor(horse_id) THEN CAST(horse_id AS BIGINT) END AS horse_id,
        CASE WHEN jockey_id = floor(jockey_id) THEN CAST(jockey_id AS BIGINT) END AS jockey_id,
        CASE WHEN trainer_id = floor(trainer_id) THEN CAST(trainer_id AS BIGINT) END AS trainer_id,
        CASE WHEN draw = floor(draw) THEN CAST(draw AS BIGINT) END AS draw,
        actual_weight, declared_weight, win_odds, place_odds,
        CASE WHEN result = floor(result) THEN CAST(result AS BIGINT) END AS result,
        finish_time, received_at
    FROM p
)
SELECT race_id, horse_no, horse_id, jockey_id, trainer_id, draw, actual_weight, declared_weight,
    CASE WHEN NOT isnan(win_odds) AND win_odds > 1 AND win_odds <= 999 THEN win_odds END AS win_odds,
    CASE WHEN NOT isnan(place_odds) AND place_odds > 1 AND place_odds <= 999 THEN place_odds END AS place_odds,
    CASE WHEN result > 0 THEN result END AS result,
    CAST(CASE WHEN result = 1 THEN 1 ELSE 0 END AS INTEGER) AS won,
    finish_time, received_at
FROM t WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
