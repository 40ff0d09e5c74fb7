-- Cleaned runner rows per race.
SELECT race_id, count(*) AS field_size FROM runs
WHERE race_id IS NOT NULL AND horse_id IS NOT NULL GROUP BY race_id
