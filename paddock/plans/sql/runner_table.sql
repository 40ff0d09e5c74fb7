-- Cleaned runners with their race's pre-race columns.
WITH t AS ({{cleaned_runner_table}})
SELECT race_id, horse_no, horse_id, date, venue, race_no, config, surface, distance, going, horse_ratings,
       race_class, prize
FROM t
