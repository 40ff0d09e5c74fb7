-- Everything the stream appends: the cleaned runner feed.
{{runner_feed_clean}}
