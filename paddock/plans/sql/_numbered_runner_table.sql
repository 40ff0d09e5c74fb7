-- The cleaned runner table; copy_no orders rows that tie on race, horse and outcome, the same for every entity.
SELECT *, row_number() OVER (
    PARTITION BY race_id, horse_no, horse_id, date, result, won
    ORDER BY jockey_id NULLS LAST, trainer_id NULLS LAST, actual_weight NULLS FIRST, draw NULLS FIRST,
             horse_age NULLS FIRST, horse_country NULLS FIRST, horse_rating NULLS FIRST, horse_type NULLS FIRST,
             win_odds NULLS FIRST) AS copy_no
FROM ({{cleaned_runner_table}})
