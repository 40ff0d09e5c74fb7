-- Runner table with the newest feed version of each runner merged in.
WITH target AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, horse_id ORDER BY
            horse_no NULLS LAST, horse_age NULLS LAST, horse_country NULLS LAST, horse_type NULLS LAST,
            horse_rating NULLS LAST, horse_gear NULLS LAST, declared_weight NULLS LAST, actual_weight NULLS LAST,
            draw NULLS LAST, trainer_id NULLS LAST, jockey_id NULLS LAST, win_odds NULLS LAST, place_odds NULLS LAST,
            result NULLS LAST, won NULLS LAST, finish_time NULLS LAST, position_sec1 NULLS LAST, position_sec2 NULLS LAST,
            position_sec3 NULLS LAST, position_sec4 NULLS LAST, position_sec5 NULLS LAST, position_sec6 NULLS LAST,
            behind_sec1 NULLS LAST, behind_sec2 NULLS LAST, behind_sec3 NULLS LAST, behind_sec4 NULLS LAST,
            behind_sec5 NULLS LAST, behind_sec6 NULLS LAST, time1 NULLS LAST, time2 NULLS LAST, time3 NULLS LAST,
            time4 NULLS LAST, time5 NULLS LAST, time6 NULLS LAST, lengths_behind NULLS LAST) AS rn
        FROM runs WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
    ) WHERE rn = 1
),
feed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id, horse_id ORDER BY received_at DESC,
            horse_no NULLS LAST, jockey_id NULLS LAST, trainer_id NULLS LAST, draw NULLS LAST, actual_weight NULLS LAST,
            declared_weight NULLS LAST, win_odds NULLS LAST, place_odds NULLS LAST, result NULLS LAST, won NULLS LAST,
            finish_time NULLS LAST) AS rn
        FROM ({{runner_feed_clean}})
    ) WHERE rn = 1
)
SELECT coalesce(t.race_id, f.race_id) AS race_id,
    coalesce(f.horse_no, t.horse_no) AS horse_no,
    coalesce(t.horse_id, f.horse_id) AS horse_id,
    t.horse_age, t.horse_country, t.horse_type, t.horse_rating, t.horse_gear,
    coalesce(f.declared_weight, t.declared_weight) AS declared_weight,
    coalesce(f.actual_weight, t.actual_weight) AS actual_weight,
    coalesce(f.draw, t.draw) AS draw,
    coalesce(f.trainer_id, t.trainer_id) AS trainer_id,
    coalesce(f.jockey_id, t.jockey_id) AS jockey_id,
    coalesce(f.win_odds, t.win_odds) AS win_odds,
    coalesce(f.place_odds, t.place_odds) AS place_odds,
    coalesce(f.result, t.result) AS result,
    CAST(CASE WHEN t.race_id IS NULL THEN f.won
         WHEN f.race_id IS NULL THEN t.won
         WHEN coalesce(f.result, t.result) = 1 THEN 1
         WHEN coalesce(f.result, t.result) IS NOT NULL THEN 0
         ELSE t.won END AS INTEGER) AS won,
    coalesce(f.finish_time, t.finish_time) AS finish_time,
    t.position_sec1, t.position_sec2, t.position_sec3, t.position_sec4, t.position_sec5, t.position_sec6,
    t.behind_sec1, t.behind_sec2, t.behind_sec3, t.behind_sec4, t.behind_sec5, t.behind_sec6,
    t.time1, t.time2, t.time3, t.time4, t.time5, t.time6, t.lengths_behind
FROM target t FULL OUTER JOIN feed f ON t.race_id = f.race_id AND t.horse_id = f.horse_id
