-- Races with an id, first copy per race by all columns.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY race_id
        ORDER BY date NULLS LAST, venue NULLS LAST, race_no NULLS LAST, config NULLS LAST, surface NULLS LAST,
                 distance NULLS LAST, going NULLS LAST, horse_ratings NULLS LAST, race_class NULLS LAST,
                 prize NULLS LAST, sec_time1 NULLS LAST, sec_time2 NULLS LAST, sec_time3 NULLS LAST,
                 time1 NULLS LAST, time2 NULLS LAST, time3 NULLS LAST, win_combination1 NULLS LAST,
                 win_dividend1 NULLS LAST, place_combination1 NULLS LAST, place_combination2 NULLS LAST,
                 place_combination3 NULLS LAST, place_dividend1 NULLS LAST, place_dividend2 NULLS LAST,
                 place_dividend3 NULLS LAST) AS rn
    FROM races WHERE race_id IS NOT NULL
) WHERE rn = 1
