"""Jobs that ingest and merge the second provider's feeds, in batch and as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import cleaning, merge
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.tables import write_parquet
from paddock.streaming import feeds as streams


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned runner feed (returned) and race feed (written beside it)."""
    ws = Workspace.of(spark, data_dir)
    base = work_path(spark, "feeds")
    write_parquet(cleaning.clean_race_feed(ws.table("race_feed")), f"{base}/race_feed")
    write_parquet(cleaning.clean_runner_feed(ws.table("runner_feed")), f"{base}/runner_feed")
    return spark.read.parquet(f"{base}/runner_feed")


def upsert_race_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The race table with the provider's newest race versions merged in."""
    ws = Workspace.of(spark, data_dir)
    races = cleaning.clean_races(ws.table("races"))
    return merge.upsert_races(races, cleaning.clean_race_feed(ws.table("race_feed")))


def upsert_runner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runner table with the provider's newest runner versions merged in."""
    ws = Workspace.of(spark, data_dir)
    runs = cleaning.clean_runs(ws.table("runs"))
    return merge.upsert_runners(runs, cleaning.clean_runner_feed(ws.table("runner_feed")))


def stream_ingest_runner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned runner feed appended by a restartable stream; returns the sink's rows."""
    base = work_path(spark, "runner-feed-stream")
    return streams.ingest_runner_feed_stream(spark, data_dir, f"{base}/sink", f"{base}/checkpoint")


def stream_career_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horse career totals maintained from streamed runner results."""
    return streams.career_state_stream(spark, data_dir, work_path(spark, "career-state"))


def stream_race_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair market probabilities kept current as streamed odds arrive."""
    return streams.race_pricing_stream(spark, data_dir, work_path(spark, "race-pricing"))
