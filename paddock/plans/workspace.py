"""Stages shared by many jobs over one data folder, built once per session and persisted.

The cleaned runner table, the feature tables and the priced tables are read by
most jobs. A :class:`Workspace` builds each stage lazily the first time it is
asked for and keeps it persisted (memory, spilling to disk), so later jobs in
the same session reuse it. A lost executor only drops cached blocks, which
Spark recomputes from the deterministic lineage.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import cleaning, features, market, scoring
from paddock.operators.audit import time_split
from paddock.schema import TABLE_COLUMNS
from paddock.session import tasks_for
from paddock.sources.tables import read_table

# Raw copies of columns that the feature matrix zero-fills, kept for pricing and narration.
RAW_KEEP = {"draw_raw": "draw", "distance_raw": "distance"}
PASS_THROUGH = ["win_odds", "won", "result", "race_class", "draw_raw", "distance_raw"]


class Workspace:
    _lock = threading.Lock()
    _instances: dict[tuple[str, str], "Workspace"] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stages: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
        with cls._lock:
            ws = cls._instances.get(key)
            if ws is None:
                ws = cls(spark, data_dir)
                cls._instances[key] = ws
            return ws

    def _stage(self, key: tuple, build) -> DataFrame:
        df = self._stages.get(key)
        if df is None:
            df = build()
            self._stages[key] = df
        return df

    def table(self, name: str) -> DataFrame:
        """A table of the folder. Races and runs that were delivered as text get their types."""
        df = read_table(self.spark, self.data_dir, name)
        as_text = name in TABLE_COLUMNS and all(kind == "string" for _, kind in df.dtypes)
        return cleaning.typed_table(df, name) if as_text else df

    def runner_table(self) -> DataFrame:
        """The cleaned runner table (persisted)."""
        return self._stage(
            ("runner_table",),
            lambda: cleaning.load_tables(self.table("races"), self.table("runs"), persist=True, tasks=self.tasks),
        )

    @cached_property
    def tasks(self) -> int | None:
        """Tasks for shuffles of all runners; None if the session's setting is enough."""
        return tasks_for(self.spark, self.table("runs").count())

    def runners_once(self) -> DataFrame:
        """The runner table for a job that reads some of its columns once: what is kept already, else straight from the tables."""
        table = self._stages.get(("runner_table",))
        if table is None:
            table = cleaning.load_tables(self.table("races"), self.table("runs"), persist=False, tasks=self.tasks)
        return table

    def feature_inputs(self) -> DataFrame:
        """The columns of the runner table that features, splits and prices need (persisted).

        They are read from the tables by themselves: most jobs need no others, and a whole runner row is several times
        as wide.
        """

        def build():
            table = self.runners_once().withColumns({k: F.col(v) for k, v in RAW_KEEP.items()})
            return features.feature_inputs(table, PASS_THROUGH).persist(StorageLevel.MEMORY_AND_DISK)

        return self._stage(("feature_inputs",), build)

    def priced_table(self, table: DataFrame, history: str = "row", method: str = "multiplicative") -> DataFrame:
        """Price the runners of another cleaned runner table with the rule model, as :meth:`priced` does this folder's."""
        own = Workspace(self.spark, self.data_dir)
        own._stages[("runner_table",)] = table
        return own.priced(history, method)

    def feature_frame(self, history: str = "row") -> DataFrame:
        """Features per runner plus raw pass-through columns (persisted)."""

        def build():
            return features.feature_frame(
                self.feature_inputs(), history=history, keep=PASS_THROUGH, tasks=self.tasks
            ).persist(StorageLevel.MEMORY_AND_DISK)

        return self._stage(("features", history), build)

    def rule_scores(self, history: str = "row") -> DataFrame:
        return self._stage(("rules", history), lambda: scoring.score_rules(self.feature_frame(history)))

    def priced(self, history: str = "row", method: str = "multiplicative") -> DataFrame:
        """Every runner priced with the rule model's probability (persisted)."""

        def build():
            scored = self.rule_scores(history)
            keep = ["won", "result", "draw", "venue", "going", "distance", "race_class", "horse_runs", "field_size",
                    "rule_raw", "rule_prob", *[f"contrib_{n}" for n, _ in scoring.SIGNALS]]
            scored = scored.withColumns({"draw": F.col("draw_raw"), "distance": F.col("distance_raw")})
            return market.price_races(scored, prob_col="rule_prob", method=method, keep=keep, persist=True)

        return self._stage(("priced", history, method), build)

    def split_rows(self, frac: float = 0.7) -> DataFrame:
        return self._stage(("split", frac), lambda: time_split(self.runner_table(), frac).persist(
            StorageLevel.MEMORY_AND_DISK))
