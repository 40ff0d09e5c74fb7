-- Percentile of the rule total within the race.
WITH t AS ({{rule_features}})
SELECT race_id, horse_no, horse_id, rule_raw,
    CASE WHEN count(*) OVER (PARTITION BY race_id) > 1
         THEN 100.0e0 * (rank() OVER (PARTITION BY race_id ORDER BY round(rule_raw, 9)) - 1) / (count(*) OVER (PARTITION BY race_id) - 1)
         ELSE 0.0e0 END AS rule_score
FROM t
