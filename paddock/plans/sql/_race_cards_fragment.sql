-- Race cards: conditions, field size and the first three finishers of each race.
WITH t AS ({{cleaned_runner_table}}),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY race_id
        ORDER BY CASE WHEN result IN (1, 2, 3) THEN 0 ELSE 1 END, result ASC NULLS LAST, horse_no ASC NULLS LAST,
            horse_id ASC NULLS LAST, draw ASC NULLS LAST, win_odds ASC NULLS LAST
    ) AS rn
    FROM t
),
items AS (
    SELECT race_id,
        string_agg(CAST(result AS VARCHAR) || ': horse ' || CAST(horse_id AS VARCHAR) || ' (draw '
                   || coalesce(CAST(draw AS VARCHAR), '?') || ', odds '
                   || coalesce(printf('%.1f', round(win_odds, 1)), '?') || ')', '; ' ORDER BY rn) AS placings
    FROM ranked WHERE result IN (1, 2, 3) AND rn <= 3 GROUP BY race_id
),
races AS (
    SELECT race_id, min(venue) AS venue, min(date) AS date, min(distance) AS distance, min(going) AS going,
        min(race_class) AS race_class, count(*) AS n
    FROM t GROUP BY race_id
)
SELECT 'race-' || CAST(r.race_id AS VARCHAR) AS doc_id,
    'Race ' || CAST(r.race_id AS VARCHAR) || ' at ' || coalesce(r.venue, '?') || ' on '
    || coalesce(strftime(r.date, '%Y-%m-%d'), '?') || ': ' || coalesce(CAST(r.distance AS VARCHAR), '?')
    || 'm, going ' || coalesce(r.going, '?') || ', class ' || coalesce(CAST(r.race_class AS VARCHAR), '?') || ', '
    || CAST(r.n AS VARCHAR) || ' runners. Placings: ' || coalesce(i.placings || '.', 'none.') AS text,
    struct_pack(race_id := r.race_id, venue := r.venue, distance := r.distance, going := r.going, date := r.date) AS meta
FROM races r LEFT JOIN items i USING (race_id)
