"""paddock: race-meeting analytics on Spark DataFrames.

Cleans race and runner tables, builds point-in-time features, scores runners
with a transparent rule model or learned boosted trees, removes the bookmaker
margin from odds, prices and backtests betting strategies, and narrates and
searches the results, all as Spark jobs over whole tables.
"""

__version__ = "0.1.0"
