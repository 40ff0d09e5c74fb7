-- Draw over field size.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, draw, field_size, draw / greatest(field_size, 1) AS draw_norm FROM t
