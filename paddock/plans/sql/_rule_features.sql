-- Zero-filled feature matrix (row history) with the rule model's scores and a few raw columns.
WITH t AS ({{numbered_runner_table}}),
h AS (
    SELECT *,
        count(*) OVER wh AS h_n, sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER wh AS h_w,
        sum(CASE WHEN result BETWEEN 1 AND 3 THEN 1 ELSE 0 END) OVER wh AS h_p,
        avg(won) OVER wh3 AS h_fw, avg(result) OVER wh3 AS h_fp,
        date - lag(date) OVER wo AS h_gap,
        count(*) OVER wj AS j_n, sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER wj AS j_w, avg(won) OVER wj20 AS j_fw,
        count(*) OVER wt AS t_n, sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER wt AS t_w, avg(won) OVER wt20 AS t_fw,
        avg(actual_weight) OVER (PARTITION BY race_id) AS mean_weight,
        avg(horse_rating) OVER (PARTITION BY race_id) AS mean_rating
    FROM t
    WINDOW
        wo AS (PARTITION BY horse_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no),
        wh AS (wo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        wh3 AS (wo ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        wjo AS (PARTITION BY jockey_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no),
        wj AS (wjo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        wj20 AS (wjo ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
        wto AS (PARTITION BY trainer_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no),
        wt AS (wto ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        wt20 AS (wto ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
),
f AS (
    SELECT race_id, horse_no, horse_id, date, venue, going, config, horse_type, horse_country, surface,
        win_odds, won, result, draw AS draw_raw, distance AS distance_raw, race_class, field_size AS field_size_raw,
        CAST(h_n AS DOUBLE) AS horse_runs,
        CASE WHEN h_n > 0 THEN h_w / h_n ELSE 0.0e0 END AS horse_win_rate,
        CASE WHEN h_n > 0 THEN h_p / h_n ELSE 0.0e0 END AS horse_place_rate,
        coalesce(h_fw, 0.0e0) AS horse_form_win_3,
        coalesce(h_fp, 0.0e0) AS horse_form_pos_3,
        CAST(coalesce(h_gap, 9999) AS DOUBLE) AS horse_days_since,
        CASE WHEN h_n = 0 THEN 1.0e0 ELSE 0.0e0 END AS is_debut,
        CAST(CASE WHEN jockey_id IS NULL THEN 0 ELSE j_n END AS DOUBLE) AS jockey_runs,
        CASE WHEN jockey_id IS NOT NULL AND j_n > 0 THEN j_w / j_n ELSE 0.0e0 END AS jockey_win_rate,
        CASE WHEN jockey_id IS NOT NULL THEN coalesce(j_fw, 0.0e0) ELSE 0.0e0 END AS jockey_form_win_20,
        CAST(CASE WHEN trainer_id IS NULL THEN 0 ELSE t_n END AS DOUBLE) AS trainer_runs,
        CASE WHEN trainer_id IS NOT NULL AND t_n > 0 THEN t_w / t_n ELSE 0.0e0 END AS trainer_win_rate,
        CASE WHEN trainer_id IS NOT NULL THEN coalesce(t_fw, 0.0e0) ELSE 0.0e0 END AS trainer_form_win_20,
        coalesce(CAST(draw AS DOUBLE), 0.0e0) AS draw,
        coalesce(draw / greatest(field_size, 1), 0.0e0) AS draw_norm,
        CAST(field_size AS DOUBLE) AS field_size,
        coalesce(actual_weight, 0.0e0) AS actual_weight,
        coalesce(actual_weight - mean_weight, 0.0e0) AS weight_vs_field,
        coalesce(CAST(distance AS DOUBLE), 0.0e0) AS distance,
        CASE WHEN distance <= 1200 THEN 1.0e0 ELSE 0.0e0 END AS is_sprint,
        CASE WHEN distance >= 1800 THEN 1.0e0 ELSE 0.0e0 END AS is_route,
        coalesce(CAST(horse_age AS DOUBLE), 0.0e0) AS horse_age,
        coalesce(horse_rating, 0.0e0) AS horse_rating,
        coalesce(horse_rating - mean_rating, 0.0e0) AS rating_vs_field,
        CAST(coalesce(won, 0) AS INTEGER) AS y
    FROM h
),
z AS (
    SELECT *,
        CASE WHEN stddev_pop(horse_win_rate) OVER r >= 1e-12 THEN (horse_win_rate - avg(horse_win_rate) OVER r) / stddev_pop(horse_win_rate) OVER r ELSE 0.0e0 END AS z_horse_win_rate,
        CASE WHEN stddev_pop(horse_place_rate) OVER r >= 1e-12 THEN (horse_place_rate - avg(horse_place_rate) OVER r) / stddev_pop(horse_place_rate) OVER r ELSE 0.0e0 END AS z_horse_place_rate,
        CASE WHEN stddev_pop(horse_form_win_3) OVER r >= 1e-12 THEN (horse_form_win_3 - avg(horse_form_win_3) OVER r) / stddev_pop(horse_form_win_3) OVER r ELSE 0.0e0 END AS z_horse_form_win_3,
        -CASE WHEN stddev_pop(horse_form_pos_3) OVER r >= 1e-12 THEN (horse_form_pos_3 - avg(horse_form_pos_3) OVER r) / stddev_pop(horse_form_pos_3) OVER r ELSE 0.0e0 END AS z_horse_form_pos_3,
        CASE WHEN stddev_pop(rating_vs_field) OVER r >= 1e-12 THEN (rating_vs_field - avg(rating_vs_field) OVER r) / stddev_pop(rating_vs_field) OVER r ELSE 0.0e0 END AS z_rating_vs_field,
        CASE WHEN stddev_pop(jockey_win_rate) OVER r >= 1e-12 THEN (jockey_win_rate - avg(jockey_win_rate) OVER r) / stddev_pop(jockey_win_rate) OVER r ELSE 0.0e0 END AS z_jockey_win_rate,
        CASE WHEN stddev_pop(jockey_form_win_20) OVER r >= 1e-12 THEN (jockey_form_win_20 - avg(jockey_form_win_20) OVER r) / stddev_pop(jockey_form_win_20) OVER r ELSE 0.0e0 END AS z_jockey_form_win_20,
        CASE WHEN stddev_pop(trainer_win_rate) OVER r >= 1e-12 THEN (trainer_win_rate - avg(trainer_win_rate) OVER r) / stddev_pop(trainer_win_rate) OVER r ELSE 0.0e0 END AS z_trainer_win_rate,
        -CASE WHEN stddev_pop(weight_vs_field) OVER r >= 1e-12 THEN (weight_vs_field - avg(weight_vs_field) OVER r) / stddev_pop(weight_vs_field) OVER r ELSE 0.0e0 END AS z_weight_vs_field,
        -CASE WHEN stddev_pop(draw_norm) OVER r >= 1e-12 THEN (draw_norm - avg(draw_norm) OVER r) / stddev_pop(draw_norm) OVER r ELSE 0.0e0 END AS z_draw_norm,
        -CASE WHEN stddev_pop(horse_days_since) OVER r >= 1e-12 THEN (horse_days_since - avg(horse_days_since) OVER r) / stddev_pop(horse_days_since) OVER r ELSE 0.0e0 END AS z_horse_days_since
    FROM f
    WINDOW r AS (PARTITION BY race_id)
),
c AS (
    SELECT *,
        z_horse_win_rate / 11 AS contrib_horse_win_rate, z_horse_place_rate / 11 AS contrib_horse_place_rate,
        z_horse_form_win_3 / 11 AS contrib_horse_form_win_3, z_horse_form_pos_3 / 11 AS contrib_horse_form_pos_3,
        z_rating_vs_field / 11 AS contrib_rating_vs_field, z_jockey_win_rate / 11 AS contrib_jockey_win_rate,
        z_jockey_form_win_20 / 11 AS contrib_jockey_form_win_20, z_trainer_win_rate / 11 AS contrib_trainer_win_rate,
        z_weight_vs_field / 11 AS contrib_weight_vs_field, z_draw_norm / 11 AS contrib_draw_norm,
        z_horse_days_since / 11 AS contrib_horse_days_since
    FROM z
),
s AS (
    SELECT *,
        contrib_horse_win_rate + contrib_horse_place_rate + contrib_horse_form_win_3 + contrib_horse_form_pos_3
        + contrib_rating_vs_field + contrib_jockey_win_rate + contrib_jockey_form_win_20 + contrib_trainer_win_rate
        + contrib_weight_vs_field + contrib_draw_norm + contrib_horse_days_since AS rule_raw
    FROM c
),
e AS (SELECT *, exp(rule_raw - max(rule_raw) OVER (PARTITION BY race_id)) AS e FROM s)
SELECT * EXCLUDE (e), e / sum(e) OVER (PARTITION BY race_id) AS rule_prob FROM e
