"""Streaming ingestion and state over the provider's runner feed.

Every job checkpoints to a folder under the shared ``spark.checkpoint.dir``,
so a stopped query restarts where it left off. Sinks are idempotent: the file
sink commits each micro-batch through its own log, and ``foreachBatch`` writes
each batch to a folder named by its batch id, overwriting on a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.cleaning import clean_runner_feed
from paddock.sources.feeds import read_feed_stream


def _run(writer, available_now: bool = True):
    """Start a query and wait until all available input is processed."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def ingest_runner_feed_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files=None) -> DataFrame:
    """Append cleaned runner feed rows to the Parquet table ``sink``; return the committed rows.

    Restarting with the same ``checkpoint`` resumes without losing or doubling rows.
    """
    stream = clean_runner_feed(read_feed_stream(spark, folder, "runner_feed", max_files))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    _run(writer.outputMode("append"))
    return spark.read.parquet(sink)


def _versioned_updates(stream: DataFrame, keys: list[str], key_expr, fields: list[str], out: str, checkpoint: str,
                       on_batch=None):
    """Keep the best version per key in Spark's state store; log each batch's changed keys by batch id."""
    best = stream.groupBy(*keys).agg(F.max(F.struct(key_expr.alias("_k"), *[F.col(f) for f in fields])).alias("_v"))
    changed = best.select(*keys, *[F.col(f"_v.{f}").alias(f) for f in fields])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )
        if on_batch is not None:
            on_batch(batch, batch_id)

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    _run(writer)


def current_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The latest logged version per key across all batch folders."""
    log = spark.read.parquet(out)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn", "batch_id")


def career_state_stream(spark: SparkSession, folder: str, base: str, max_files=None) -> DataFrame:
    """Horse career totals from the latest settled result of every runner, late results included."""
    feed = clean_runner_feed(read_feed_stream(spark, folder, "runner_feed", max_files))
    settled = feed.filter(F.col("result").isNotNull())
    key = F.struct(F.col("received_at"), (-F.col("result")).alias("neg_result"))
    _versioned_updates(settled, ["race_id", "horse_id"], key, ["result"], f"{base}/runners", f"{base}/checkpoint")
    runners = current_versions(spark, f"{base}/runners", ["race_id", "horse_id"])
    return runners.groupBy("horse_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("result") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("result").between(1, 3), 1)).alias("places"),
    )


def race_pricing_stream(spark: SparkSession, folder: str, base: str, max_files=None) -> DataFrame:
    """Fair market win probabilities per runner from the current odds of every race.

    Each micro-batch logs the changed runners and re-prices only the races it
    touched, from the current odds of all their runners.
    """
    feed = clean_runner_feed(read_feed_stream(spark, folder, "runner_feed", max_files))
    key = F.struct(
        F.col("received_at"), F.col("win_odds").isNotNull().alias("has_odds"), (-F.col("win_odds")).alias("neg_odds")
    )
    runners_path, prices_path = f"{base}/runners", f"{base}/prices"

    def reprice(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("race_id").distinct()
        current = current_versions(batch.sparkSession, runners_path, ["race_id", "horse_id"]).join(
            touched, "race_id", "left_semi"
        )
        priced = price_current(current).withColumn("batch_id", F.lit(batch_id).cast("long"))
        priced.write.mode("overwrite").parquet(f"{prices_path}/batch_id={batch_id}")

    _versioned_updates(feed, ["race_id", "horse_id"], key, ["win_odds"], runners_path, f"{base}/checkpoint", reprice)
    prices = spark.read.parquet(prices_path)
    latest = Window.partitionBy("race_id").orderBy(F.desc("batch_id"))
    newest = prices.withColumn("_last", F.max("batch_id").over(Window.partitionBy("race_id")))
    del latest
    return newest.filter(F.col("batch_id") == F.col("_last")).select("race_id", "horse_id", "win_odds", "fair_market_prob")


def price_current(runners: DataFrame) -> DataFrame:
    """(1/odds) over the race sum of 1/odds of runners with odds; 0 without odds."""
    r = F.when(F.col("win_odds").isNotNull(), 1.0 / F.col("win_odds"))
    total = F.sum(r).over(Window.partitionBy("race_id"))
    return runners.select(
        "race_id", "horse_id", "win_odds",
        F.coalesce(F.try_divide(r, total), F.lit(0.0)).alias("fair_market_prob"),
    )
