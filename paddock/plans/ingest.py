"""Jobs that read, clean and join the race tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import audit, cleaning
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.tables import csv_round_trip, write_parquet


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned runner table: every kept runner with its race's pre-race columns and field size."""
    return Workspace.of(spark, data_dir).runner_table()


def canonical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider's runner feed with canonical column names, values untouched."""
    return cleaning.canonical_columns(Workspace.of(spark, data_dir).table("runner_feed"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider's runner feed parsed into numbers; unparseable text becomes NULL."""
    feed = Workspace.of(spark, data_dir).table("runner_feed")
    typed = feed.transform(cleaning.canonical_columns).transform(cleaning.coerce_numeric)
    return typed.select(
        "race_id", "horse_no", "horse_id", "jockey_id", "trainer_id", "draw", "actual_weight",
        "declared_weight", "win_odds", "place_odds", "result", "finish_time", "received_at",
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race dates of the provider's race feed parsed; unreadable dates become NULL."""
    return cleaning.parse_dates(Workspace.of(spark, data_dir).table("race_feed"))


def clean_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races with an id, one row per race."""
    return cleaning.clean_races(Workspace.of(spark, data_dir).table("races"))


def clean_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner rows with both a race and a horse id; repeated rows kept."""
    return cleaning.clean_runs(Workspace.of(spark, data_dir).table("runs"))


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed results with non-positive positions blanked and the win flag derived."""
    feed = Workspace.of(spark, data_dir).table("runner_feed")
    typed = feed.transform(cleaning.canonical_columns).transform(cleaning.coerce_numeric)
    return cleaning.clean_outcomes(typed).select("race_id", "horse_id", "result", "won", "received_at")


def clean_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runner odds with invalid decimal odds blanked."""
    runs = Workspace.of(spark, data_dir).table("runs")
    return cleaning.clean_odds(runs).select("race_id", "horse_no", "horse_id", "win_odds", "place_odds")


def runner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned runners with the pre-race columns of their race; unknown races give NULLs."""
    ws = Workspace.of(spark, data_dir)
    table = ws.runner_table()
    return table.select("race_id", "horse_no", "horse_id", *cleaning.RACE_PRE_RACE)


def field_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned runner rows per race."""
    return cleaning.field_size(Workspace.of(spark, data_dir).table("runs"))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct races and runner rows in the cleaned runner table."""
    return cleaning.dataset_counts(Workspace.of(spark, data_dir).runner_table())


def write_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned runner table as CSV with a header and read it back with its types."""
    table = Workspace.of(spark, data_dir).runner_table()
    return csv_round_trip(table, work_path(spark, "runner-table-csv"))


def select_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runners of the race each question names, narrowed to the named horses if any."""
    from paddock.operators.questions import parse_questions, select_runners as select

    ws = Workspace.of(spark, data_dir)
    return select(parse_questions(ws.table("questions"), one_per_id=False), ws.runner_table())


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession")]


def audit_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose recorded results contradict each other; their runners are written to a quarantine table."""
    ws = Workspace.of(spark, data_dir)
    base = work_path(spark, "result-audit")
    write_parquet(audit.contradicting_results(ws.runner_table(), cleaning.clean_races(ws.table("races"))), f"{base}/issues")
    found = spark.read.parquet(f"{base}/issues")
    write_parquet(ws.runner_table().join(found, "race_id", "left_semi"), f"{base}/quarantine")
    return found
