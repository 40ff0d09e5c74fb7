-- Winner rank metrics under the rule model.
WITH t AS ({{priced_table}}),
r AS (SELECT race_id, won, model_prob, row_number() OVER (PARTITION BY race_id ORDER BY model_prob DESC NULLS LAST, horse_no ASC NULLS LAST, horse_id) AS rk FROM t),
b AS (SELECT race_id, min(CASE WHEN won = 1 THEN rk END) AS best FROM r GROUP BY race_id HAVING count(model_prob) > 0)
SELECT count(*) AS races_scored, avg(CASE WHEN best = 1 THEN 1.0e0 ELSE 0.0e0 END) AS top1_hit_rate,
    avg(CASE WHEN best <= 3 THEN 1.0e0 ELSE 0.0e0 END) AS top3_hit_rate, avg(1.0e0 / best) AS mean_reciprocal_rank
FROM b WHERE best IS NOT NULL
