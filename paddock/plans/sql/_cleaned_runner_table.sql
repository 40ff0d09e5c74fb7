-- The cleaned runner table: kept runners with cleaned outcomes and odds, their
-- race's pre-race columns (first copy of each race by all columns) and field size.
SELECT r.*, c.date, c.venue, c.race_no, c.config, c.surface, c.distance, c.going,
       c.horse_ratings, c.race_class, c.prize,
       count(*) OVER (PARTITION BY r.race_id) AS field_size
FROM (
    SELECT * REPLACE (
        CASE WHEN result > 0 THEN result END AS result,
        CASE WHEN NOT isnan(win_odds) AND win_odds > 1 AND win_odds <= 999 THEN win_odds END AS win_odds,
        CASE WHEN NOT isnan(place_odds) AND place_odds > 1 AND place_odds <= 999 THEN place_odds END AS place_odds)
    FROM runs WHERE race_id IS NOT NULL AND horse_id IS NOT NULL
) r
LEFT JOIN (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY race_id
            ORDER BY race_id, date NULLS LAST, venue NULLS LAST, race_no NULLS LAST, config NULLS LAST,
                     surface NULLS LAST, distance NULLS LAST, going NULLS LAST, horse_ratings NULLS LAST,
                     race_class NULLS LAST, prize NULLS LAST, sec_time1 NULLS LAST, sec_time2 NULLS LAST,
                     sec_time3 NULLS LAST, time1 NULLS LAST, time2 NULLS LAST, time3 NULLS LAST,
                     win_combination1 NULLS LAST, win_dividend1 NULLS LAST, place_combination1 NULLS LAST,
                     place_combination2 NULLS LAST, place_combination3 NULLS LAST, place_dividend1 NULLS LAST,
                     place_dividend2 NULLS LAST, place_dividend3 NULLS LAST) AS rn
        FROM races WHERE race_id IS NOT NULL
    ) WHERE rn = 1
) c ON r.race_id = c.race_id
