"""Chronological split and leakage audits, as report tables and as a guard before fitting."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.features import CATEGORICAL_FEATURES, MARKET_FEATURES, NUMERIC_FEATURES

PRE_RACE_COLUMNS = {
    "date", "venue", "race_no", "config", "surface", "distance", "going", "horse_ratings", "race_class",
    "prize", "horse_no", "horse_age", "horse_country", "horse_type", "horse_rating", "horse_gear",
    "declared_weight", "actual_weight", "draw", "trainer_id", "jockey_id",
}
MARKET_COLUMNS = {"win_odds", "place_odds"}
LEAKAGE_PATTERN = (
    r"^(result|won|finish_time|lengths_behind|position_sec[0-9]+|behind_sec[0-9]+|sec_time[0-9]+|time[0-9]+"
    r"|.*dividend[0-9]*|.*combination[0-9]*)$"
)


class LeakageError(ValueError):
    """Raised when a model input is a result, settlement or (excluded) market column."""


def time_split(table: DataFrame, frac: float = 0.7) -> DataFrame:
    """Mark rows 'train' before the cut date and 'test' on or after it; undated rows get NULL.

    The cut date is the date of the row at 0-based position floor(n * frac) in
    date order (nulls last). Only a per-date count table, whose size is bounded
    by the calendar, is ordered as a whole.
    """
    cut = cut_date_frame(table, frac)
    split = F.when(F.col("date").isNull() | F.col("cut_date").isNull(), F.lit(None).cast("string")).when(
        F.col("date") < F.col("cut_date"), F.lit("train")
    ).otherwise(F.lit("test"))
    return table.crossJoin(F.broadcast(cut)).withColumn("split", split)


def cut_date_frame(table: DataFrame, frac: float = 0.7) -> DataFrame:
    """A one-row table holding the split's cut date."""
    if not 0 < frac < 1:
        raise ValueError("frac must lie strictly between 0 and 1")
    per_date = table.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    cum = per_date.withColumn(
        "_cum", F.sum("_n").over(Window.orderBy(F.asc_nulls_last("date")).rowsBetween(Window.unboundedPreceding, 0))
    )
    total = F.sum("_n").over(Window.partitionBy(F.lit(1)))
    target = F.floor(total * F.lit(frac))
    cut = cum.withColumn("_target", target).filter(F.col("_cum") > F.col("_target")).agg(
        F.min_by("date", F.struct(F.col("date").isNull(), F.col("date"))).alias("cut_date")
    )
    return cut


def column_role(name: str) -> str:
    if name in PRE_RACE_COLUMNS:
        return "pre_race"
    if name in MARKET_COLUMNS:
        return "market"
    if re.match(LEAKAGE_PATTERN, name):
        return "leakage"
    return "derived"


def audit_columns(spark, inputs: list[str] | None = None, include_market: bool = False) -> DataFrame:
    """One row per model input with its role and whether it leaks."""
    inputs = (NUMERIC_FEATURES + CATEGORICAL_FEATURES) if inputs is None else inputs
    rows = []
    for name in inputs:
        role = column_role(name)
        leak = role == "leakage" or (role == "market" and not include_market)
        rows.append((name, role, leak))
    return spark.createDataFrame(rows, "feature string, role string, leak boolean")


def assert_no_leakage(inputs: list[str], include_market: bool = False) -> None:
    """Refuse to fit on any input that is a result, settlement or excluded market column."""
    bad = []
    for name in inputs:
        role = column_role(name)
        if role == "leakage" or (role == "market" and not include_market):
            bad.append(name)
    if bad:
        raise LeakageError(f"model inputs leak outcome or market data: {', '.join(bad)}")


def audit_correlation(features: DataFrame, numeric: list[str] | None = None, limit: float = 0.6) -> DataFrame:
    """|Pearson correlation| of each numeric feature with ``y``; NULL when either side is constant."""
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    y = F.col("y").cast("double")
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.covar_pop(x, y).alias(f"cov_{c}"),
            F.stddev_pop(x).alias(f"sx_{c}"),
        ]
    aggs.append(F.stddev_pop(y).alias("sy"))
    stats = features.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.abs(F.try_divide(F.col(f"cov_{c}"), F.col(f"sx_{c}") * F.col("sy"))).alias("abs_corr"),
        )
        for c in numeric
    ]
    out = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.feature", "r.abs_corr")
    out = out.withColumn(
        "abs_corr", F.when((F.col("abs_corr").isNull()) | F.isnan("abs_corr"), F.lit(None).cast("double")).otherwise(
            F.col("abs_corr")
        )
    )
    return out.withColumn("passed", F.coalesce(F.col("abs_corr") < limit, F.lit(True)))


def audit_split(split_rows: DataFrame) -> DataFrame:
    """Both sides non-empty, train ends no later than test starts, no race on both sides."""
    dated = split_rows.filter(F.col("split").isNotNull())
    sides = dated.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.max(F.when(F.col("split") == "train", F.col("date"))).alias("train_max_date"),
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("test_min_date"),
    )
    per_race = dated.groupBy("race_id").agg(F.count_distinct("split").alias("_sides"))
    shared = per_race.agg(F.count(F.when(F.col("_sides") > 1, 1)).alias("shared_races"))
    out = sides.crossJoin(shared)
    passed = (
        (F.col("train_rows") > 0)
        & (F.col("test_rows") > 0)
        & F.coalesce(F.col("train_max_date") <= F.col("test_min_date"), F.lit(False))
        & (F.col("shared_races") == 0)
    )
    return out.withColumn("passed", passed)


def contradicting_results(table: DataFrame, races: DataFrame) -> DataFrame:
    """Races whose recorded results contradict each other: race_id and the names of the issues found.

    ``table`` is the cleaned runner table, ``races`` the cleaned race table with
    ``win_combination1``. Runners are first reduced to one row per horse, so a
    race is never gathered and exact copies of a row raise no issue. A NULL won,
    result or horse_no contradicts nothing.
    """
    first = F.col("result") == 1
    horses = table.groupBy("race_id", "horse_id").agg(
        F.min("result").alias("low"), F.max("result").alias("high"),
        F.max((F.col("won") == 1) != first).alias("mismatch"),
        F.collect_set(F.when(first, F.col("horse_no"))).alias("numbers"))
    won = F.col("low") == 1
    found = horses.groupBy("race_id").agg(
        F.min("low").alias("best"), F.count(F.when(won, 1)).alias("winners"), F.max("mismatch").alias("mismatch"),
        F.max(F.col("low") < F.col("high")).alias("changed"), F.flatten(F.collect_set("numbers")).alias("numbers"))
    settled = races.select("race_id", "win_combination1")
    issues = {
        "no_winner": F.col("best") > 1,
        "many_winners": F.col("winners") > 1,
        "won_mismatch": F.col("mismatch"),
        "changed_result": F.col("changed"),
        "settlement_mismatch": (F.size("numbers") > 0) & ~F.array_contains("numbers", F.col("win_combination1")),
    }
    names = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()]))
    return found.join(settled, "race_id", "left").select("race_id", names.alias("issues")).where(F.size("issues") > 0)


__all__ = [
    "time_split", "audit_columns", "audit_correlation", "audit_split", "assert_no_leakage", "LeakageError",
    "contradicting_results",
    "MARKET_FEATURES",
]


def hide_outcomes(table: DataFrame, from_date: str) -> DataFrame:
    """Blank out every result column of runners dated on or after ``from_date``; undated runners keep theirs."""
    later = F.coalesce(F.col("date") >= F.lit(from_date).cast("date"), F.lit(False))
    known_later = [c for c in table.columns if re.match(LEAKAGE_PATTERN, c)]
    return table.withColumns({c: F.when(~later, F.col(c)) for c in known_later})
