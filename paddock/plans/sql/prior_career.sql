-- Career runs, win rate and place rate over all earlier rows of each entity.
WITH t AS ({{numbered_runner_table}}),
h AS (
    SELECT *,
        count(*) OVER (PARTITION BY horse_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h_n,
        sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY horse_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h_w,
        sum(CASE WHEN result BETWEEN 1 AND 3 THEN 1 ELSE 0 END) OVER (PARTITION BY horse_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h_p,
        count(*) OVER (PARTITION BY jockey_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS j_n,
        sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY jockey_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS j_w,
        sum(CASE WHEN result BETWEEN 1 AND 3 THEN 1 ELSE 0 END) OVER (PARTITION BY jockey_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS j_p,
        count(*) OVER (PARTITION BY trainer_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_n,
        sum(CASE WHEN won = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY trainer_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_w,
        sum(CASE WHEN result BETWEEN 1 AND 3 THEN 1 ELSE 0 END) OVER (PARTITION BY trainer_id ORDER BY date ASC NULLS LAST, race_id, horse_no ASC NULLS LAST, horse_id, result ASC NULLS LAST, won ASC NULLS LAST, copy_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t_p
    FROM t
)
SELECT race_id, horse_no, horse_id, jockey_id, trainer_id,
    CAST(h_n AS BIGINT) AS horse_runs,
    CASE WHEN h_n > 0 THEN h_w / h_n ELSE 0.0 END AS horse_win_rate,
    CASE WHEN h_n > 0 THEN h_p / h_n ELSE 0.0 END AS horse_place_rate,
    CAST(CASE WHEN jockey_id IS NULL THEN 0 ELSE j_n END AS BIGINT) AS jockey_runs,
    CASE WHEN jockey_id IS NOT NULL AND j_n > 0 THEN j_w / j_n ELSE 0.0 END AS jockey_win_rate,
    CASE WHEN jockey_id IS NOT NULL AND j_n > 0 THEN j_p / j_n ELSE 0.0 END AS jockey_place_rate,
    CAST(CASE WHEN trainer_id IS NULL THEN 0 ELSE t_n END AS BIGINT) AS trainer_runs,
    CASE WHEN trainer_id IS NOT NULL AND t_n > 0 THEN t_w / t_n ELSE 0.0 END AS trainer_win_rate,
    CASE WHEN trainer_id IS NOT NULL AND t_n > 0 THEN t_p / t_n ELSE 0.0 END AS trainer_place_rate
FROM h
