-- Runner rows with both ids, repeats kept.
SELECT * FROM runs WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
