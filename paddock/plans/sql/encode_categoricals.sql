-- Categorical attributes indexed by their sorted training vocabulary.
WITH t AS ({{cleaned_runner_table}}),
cut AS (
    SELECT date AS cut_date FROM (
        SELECT date, row_number() OVER (ORDER BY date ASC NULLS LAST) - 1 AS pos, count(*) OVER () AS n FROM t
    ) WHERE pos = floor(n * 0.7e0)
),
s AS (SELECT t.*, CASE WHEN date IS NULL OR cut_date IS NULL THEN NULL WHEN date < cut_date THEN 'train' ELSE 'test' END AS split FROM t CROSS JOIN cut),
v AS (
    SELECT
        list_sort(list_distinct(list(CAST(venue AS VARCHAR)) FILTER (WHERE split = 'train' AND venue IS NOT NULL))) AS venue_v,
        list_sort(list_distinct(list(CAST(going AS VARCHAR)) FILTER (WHERE split = 'train' AND going IS NOT NULL))) AS going_v,
        list_sort(list_distinct(list(CAST(config AS VARCHAR)) FILTER (WHERE split = 'train' AND config IS NOT NULL))) AS config_v,
        list_sort(list_distinct(list(CAST(horse_type AS VARCHAR)) FILTER (WHERE split = 'train' AND horse_type IS NOT NULL))) AS horse_type_v,
        list_sort(list_distinct(list(CAST(horse_country AS VARCHAR)) FILTER (WHERE split = 'train' AND horse_country IS NOT NULL))) AS horse_country_v,
        list_sort(list_distinct(list(CAST(surface AS VARCHAR)) FILTER (WHERE split = 'train' AND surface IS NOT NULL))) AS surface_v
    FROM s
)
SELECT race_id, horse_no, horse_id,
    CAST(coalesce(list_position(venue_v, CAST(venue AS VARCHAR)) - 1, len(venue_v)) AS BIGINT) AS venue_idx,
    CAST(coalesce(list_position(going_v, CAST(going AS VARCHAR)) - 1, len(going_v)) AS BIGINT) AS going_idx,
    CAST(coalesce(list_position(config_v, CAST(config AS VARCHAR)) - 1, len(config_v)) AS BIGINT) AS config_idx,
    CAST(coalesce(list_position(horse_type_v, CAST(horse_type AS VARCHAR)) - 1, len(horse_type_v)) AS BIGINT) AS horse_type_idx,
    CAST(coalesce(list_position(horse_country_v, CAST(horse_country AS VARCHAR)) - 1, len(horse_country_v)) AS BIGINT) AS horse_country_idx,
    CAST(coalesce(list_position(surface_v, CAST(surface AS VARCHAR)) - 1, len(surface_v)) AS BIGINT) AS surface_idx
FROM s CROSS JOIN v
