-- Races with an id, the first copy of each race when sorted by all columns (nulls last).
{{races_clean}}
