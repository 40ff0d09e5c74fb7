"""Feed merges are idempotent; streams survive restarts without losing or doubling rows."""

from pyspark.sql import functions as F

from paddock.operators import cleaning
from paddock.session import work_path
from paddock.sources.tables import read_table
from paddock.streaming import feeds as streams
from tests.frames import diff


def _feed_in_parts(spark, sf_mid, parts):
    """Copy the runner feed into a fresh folder as several files, oldest first."""
    feed = read_table(spark, sf_mid, "runner_feed")
    folder = work_path(spark, "feed-parts")
    ordered = feed.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at")))
    return feed, folder, ordered


def test_stream_restarts_without_loss_or_duplicates(spark, sf_mid):
    feed, folder, ordered = _feed_in_parts(spark, sf_mid, 3)
    table = f"{folder}/runner_feed.parquet"
    base = work_path(spark, "stream")
    for part in (1, 2):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(table)
    first = streams.ingest_runner_feed_stream(spark, folder, f"{base}/sink", f"{base}/ck", max_files=1)
    assert first.count() == cleaning.clean_runner_feed(ordered.filter(F.col("_part") <= 2).drop("_part")).count()
    again = streams.ingest_runner_feed_stream(spark, folder, f"{base}/sink", f"{base}/ck", max_files=1)
    assert again.count() == first.count()
    ordered.filter(F.col("_part") == 3).drop("_part").coalesce(1).write.mode("append").parquet(table)
    final = streams.ingest_runner_feed_stream(spark, folder, f"{base}/sink", f"{base}/ck", max_files=1)
    assert diff(final.collect(), cleaning.clean_runner_feed(feed).collect()) == ""


def test_career_state_survives_restart(spark, sf_mid):
    feed, folder, ordered = _feed_in_parts(spark, sf_mid, 2)
    table = f"{folder}/runner_feed.parquet"
    base = work_path(spark, "career")
    ordered.filter(F.col("_part") == 1).drop("_part").coalesce(1).write.mode("append").parquet(table)
    streams.career_state_stream(spark, folder, base)
    ordered.filter(F.col("_part") == 2).drop("_part").coalesce(1).write.mode("append").parquet(table)
    resumed = streams.career_state_stream(spark, folder, base)
    whole = streams.career_state_stream(spark, sf_mid, work_path(spark, "career-whole"))
    assert diff(resumed.collect(), whole.collect()) == ""


def test_race_pricing_sums_to_one(spark, sf_mid):
    priced = streams.race_pricing_stream(spark, sf_mid, work_path(spark, "pricing"))
    sums = priced.groupBy("race_id").agg(F.sum("fair_market_prob").alias("t")).collect()
    assert all(abs(r.t - 1.0) < 1e-9 or r.t == 0.0 for r in sums)
