-- The cleaned runner table itself.
{{cleaned_runner_table}}
