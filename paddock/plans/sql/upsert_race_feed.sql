-- Race table with the newest feed version of each race merged in.
WITH pat AS (SELECT '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$' AS p),
parsed AS (
    SELECT
        CASE WHEN regexp_matches(trim(raceId), p) AND TRY_CAST(trim(raceId) AS DOUBLE) = floor(TRY_CAST(trim(raceId) AS DOUBLE)) THEN CAST(TRY_CAST(trim(raceId) AS DOUBLE) AS BIGINT) END AS race_id,
        CASE
            WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_STRPTIME(trim(date), '%Y-%m-%d')::DATE
            WHEN regexp_matches(trim(date), '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN TRY_STRPTIME(trim(date), '%Y/%m/%d')::DATE
        END AS date,
        venue,
        CASE WHEN regexp_matches(trim(raceNo), p) AND TRY_CAST(trim(raceNo) AS DOUBLE) = floor(TRY_CAST(trim(raceNo) AS DOUBLE)) THEN CAST(TRY_CAST(trim(raceNo) AS DOUBLE) AS BIGINT) END AS race_no,
        config,
        CASE WHEN regexp_matches(trim(surface), p) AND TRY_CAST(trim(surface) AS DOUBLE) = floor(TRY_CAST(trim(surface) AS DOUBLE)) THEN CAST(TRY_CAST(trim(surface) AS DOUBLE) AS BIGINT) END AS surface,
        CASE WHEN regexp_matches(trim(distance), p) AND TRY_CAST(trim(distance) AS DOUBLE) = floor(TRY_CAST(trim(distance) AS DOUBLE)) THEN CAST(TRY_CAST(trim(distance) AS DOUBLE) AS BIGINT) END AS distance,
        going,
        CASE WHEN regexp_matches(trim(raceClass), p) AND TRY_CAST(trim(raceClass) AS DOUBLE) = floor(TRY_CAST(trim(raceClass) AS DOUBLE)) THEN CAST(TRY_CAST(trim(raceClass) AS DOUBLE) AS BIGINT) END AS race_class,
        CASE WHEN regexp_matches(trim(prize), p) THEN TRY_CAST(trim(prize) AS DOUBLE) END AS prize,
        received_at
    FROM race_feed, pat
),
feed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY received_at DESC, date NULLS LAST, venue NULLS LAST,
            race_no NULLS LAST, config NULLS LAST, surface NULLS LAST, distance NULLS LAST, going NULLS LAST,
            race_class NULLS LAST, prize NULLS LAST) AS rn
        FROM parsed WHERE race_id IS NOT NULL
    ) WHERE rn = 1
),
races_clean AS ({{races_clean}})
SELECT coalesce(r.race_id, f.race_id) AS race_id,
    coalesce(f.date, r.date) AS date, coalesce(f.venue, r.venue) AS venue, coalesce(f.race_no, r.race_no) AS race_no,
    coalesce(f.config, r.config) AS config, coalesce(f.surface, r.surface) AS surface,
    coalesce(f.distance, r.distance) AS distance, coalesce(f.going, r.going) AS going, r.horse_ratings,
    coalesce(f.race_class, r.race_class) AS race_class, coalesce(f.prize, r.prize) AS prize,
    r.sec_time1, r.sec_time2, r.sec_time3, r.time1, r.time2, r.time3, r.win_combination1, r.win_dividend1,
    r.place_combination1, r.place_combination2, r.place_combination3, r.place_dividend1, r.place_dividend2, r.place_dividend3
FROM races_clean r FULL OUTER JOIN feed f ON r.race_id = f.race_id
