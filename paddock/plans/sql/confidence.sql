-- Confidence score.
WITH t AS ({{priced_table}})
SELECT race_id, horse_no, horse_id, confidence FROM t
