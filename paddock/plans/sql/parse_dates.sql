-- Race feed dates: yyyy-MM-dd or yyyy/MM/dd with a real day, else NULL.
SELECT raceId AS race_id_text, date AS date_text,
    CASE
        WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_STRPTIME(trim(date), '%Y-%m-%d')::DATE
        WHEN regexp_matches(trim(date), '^[0-9]{4}/[0-9]{2}/[0-9]{2}$') THEN TRY_STRPTIME(trim(date), '%Y/%m/%d')::DATE
    END AS date,
    received_at
FROM race_feed
