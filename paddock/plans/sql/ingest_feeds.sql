-- The cleaned runner feed.
{{runner_feed_clean}}
