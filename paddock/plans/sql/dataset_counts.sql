-- Distinct races and rows of the cleaned runner table.
WITH t AS ({{cleaned_runner_table}})
SELECT count(DISTINCT race_id) AS n_races, count(*) AS n_runs FROM t
