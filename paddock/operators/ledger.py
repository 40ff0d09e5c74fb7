"""Betting strategies, settlement, equity curves and strategy totals.

Bets are settled on a fixed, non-compounding bankroll, so a backtest is a
projection, a running sum and an aggregate. The running sum is ordered per
strategy; partitioning only by strategy would leave four tasks holding every
bet, so the ledger is cut into (strategy, day) blocks: running sums and
running peaks are local to a block and shifted by offsets from a small table
of block totals whose window per strategy holds one row per day.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STRATEGIES = ["model_top_flat", "value_flat", "value_kelly", "market_favourite"]
BET_COLUMNS = ["strategy", "race_id", "horse_no", "horse_id", "date", "edge", "stake", "win_odds", "won"]
UNDATED = _dt.date(9999, 12, 31)


def _bets(rows: DataFrame, strategy: str, stake: Column) -> DataFrame:
    return rows.select(
        F.lit(strategy).alias("strategy"), "race_id", "horse_no", "horse_id", "date", "edge",
        stake.cast("double").alias("stake"), "win_odds", F.col("won").cast("int").alias("won"),
    )


def _top_per_race(priced: DataFrame, order: list[Column], *last: Column) -> DataFrame:
    w = Window.partitionBy("race_id").orderBy(*order, F.asc_nulls_last("horse_no"), F.asc("horse_id"), *last)
    return priced.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)


def bets_model_top(priced: DataFrame, flat_stake: float = 1.0) -> DataFrame:
    """One flat bet per race on the highest ``model_prob``; no bet when that runner has no odds."""
    top = _top_per_race(priced.filter(F.col("model_prob").isNotNull()), [F.desc("model_prob")])
    return _bets(top.filter(F.col("win_odds").isNotNull()), "model_top_flat", F.lit(flat_stake))


def bets_value_flat(priced: DataFrame, edge_threshold: float = 0.05, flat_stake: float = 1.0) -> DataFrame:
    """A flat bet on every row with ``edge >= edge_threshold`` (inclusive)."""
    return _bets(priced.filter(F.col("edge") >= edge_threshold), "value_flat", F.lit(flat_stake))


def bets_value_kelly(priced: DataFrame, edge_threshold: float = 0.05, bankroll: float = 1000.0) -> DataFrame:
    """The value runners staked ``kelly_stake * bankroll``; non-positive stakes are dropped."""
    stake = F.col("kelly_stake") * bankroll
    rows = priced.filter((F.col("edge") >= edge_threshold) & (stake > 0))
    return _bets(rows, "value_kelly", stake)


def bets_favourite(priced: DataFrame, flat_stake: float = 1.0) -> DataFrame:
    """One flat bet per race on the shortest non-missing odds; of a repeated runner's rows, the one with the least edge."""
    top = _top_per_race(priced.filter(F.col("win_odds").isNotNull()), [F.asc("win_odds")], F.asc_nulls_last("edge"))
    return _bets(top, "market_favourite", F.lit(flat_stake))


def all_bets(
    priced: DataFrame, edge_threshold: float = 0.05, flat_stake: float = 1.0, bankroll: float = 1000.0
) -> DataFrame:
    return (
        bets_model_top(priced, flat_stake)
        .unionByName(bets_value_flat(priced, edge_threshold, flat_stake))
        .unionByName(bets_value_kelly(priced, edge_threshold, bankroll))
        .unionByName(bets_favourite(priced, flat_stake))
    )


def settle_bets(bets: DataFrame) -> DataFrame:
    """returned = stake * odds for a winner, else 0 (a missing label loses); profit = returned - stake."""
    returned = F.when(F.col("won") == 1, F.col("stake") * F.col("win_odds")).otherwise(F.lit(0.0))
    return bets.withColumn("returned", returned).withColumn("profit", F.col("returned") - F.col("stake"))


def _block_ordered(settled: DataFrame, by: list[str]) -> DataFrame:
    """Local sequence, running profit and running peak inside each block of one group and day."""
    bdate = F.coalesce(F.col("date"), F.lit(UNDATED))
    df = settled.withColumn("_bdate", bdate)
    w = Window.partitionBy(*by, "_bdate").orderBy(
        F.asc("race_id"), F.desc_nulls_last("edge"), F.asc_nulls_last("horse_no"), F.asc("horse_id"), F.asc("profit")
    )
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({"_seq": F.row_number().over(w), "_local": F.sum("profit").over(upto)})
    return df.withColumn("_local_peak", F.max("_local").over(upto))


def equity_curve(settled: DataFrame) -> DataFrame:
    """Per strategy: ``seq`` from 1 in date, race, edge-descending order and cumulative ``equity``."""
    local = _block_ordered(settled, ["strategy"])
    days = local.groupBy("strategy", "_bdate").agg(F.count(F.lit(1)).alias("_n"), F.sum("profit").alias("_sum"))
    earlier = Window.partitionBy("strategy").orderBy("_bdate").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "strategy", "_bdate", F.coalesce(F.sum("_n").over(earlier), F.lit(0).cast("long")).alias("_off_n"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_offset"))
    return local.join(offsets, ["strategy", "_bdate"]).select(
        "strategy", (F.col("_off_n") + F.col("_seq")).cast("long").alias("seq"), "race_id", "horse_id", "profit",
        (F.col("_offset") + F.col("_local")).alias("equity"))


def max_drawdown(settled: DataFrame, by: tuple[str, ...] = ("strategy",)) -> DataFrame:
    """Largest fall of equity from its running peak (the peak starts at the first bet's equity).

    A day's largest fall is its own or that from an earlier day's peak to its lowest equity, so days are enough.
    """
    days = _block_ordered(settled, list(by)).groupBy(*by, "_bdate").agg(
        F.sum("profit").alias("_sum"), F.max("_local").alias("_peak"), F.min("_local").alias("_low"),
        F.max(F.col("_local_peak") - F.col("_local")).alias("_fall"))
    earlier = Window.partitionBy(*by).orderBy("_bdate").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)))
    days = days.withColumn("_carry", F.max(F.col("_offset") + F.col("_peak")).over(earlier))
    fall = F.greatest(F.col("_fall"), F.col("_carry") - F.col("_offset") - F.col("_low"))
    return days.groupBy(*by).agg(F.greatest(F.max(fall), F.lit(0.0)).alias("max_drawdown"))


def strategy_summary(settled: DataFrame, strategies: list[str] | None = None) -> DataFrame:
    """Totals per strategy, one row for each listed strategy even without bets."""
    strategies = STRATEGIES if strategies is None else strategies
    spark: SparkSession = settled.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(strategies)], "strategy string, _pos int")
    totals = settled.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("bets"),
        F.count(F.when(F.col("won") == 1, 1)).alias("wins"),
        F.sum("stake").alias("staked"),
        F.sum("returned").alias("returned"),
        F.sum("profit").alias("profit"),
    )
    out = names.join(totals, "strategy", "left").join(max_drawdown(settled), "strategy", "left")
    bets = F.coalesce(F.col("bets"), F.lit(0).cast("long"))
    staked = F.coalesce(F.col("staked"), F.lit(0.0))
    return out.select(
        "strategy",
        bets.alias("bets"),
        F.coalesce(F.col("wins"), F.lit(0).cast("long")).alias("wins"),
        F.try_divide(F.col("wins").cast("double"), F.col("bets")).alias("hit_rate"),
        staked.alias("staked"),
        F.coalesce(F.col("returned"), F.lit(0.0)).alias("returned"),
        F.coalesce(F.col("profit"), F.lit(0.0)).alias("profit"),
        F.when(F.col("staked") != 0, F.col("profit") / F.col("staked")).alias("roi"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def strategy_by_month(settled: DataFrame, dates: DataFrame) -> DataFrame:
    """Totals and drawdown of every strategy in each calendar month, rounded for reporting.

    ``dates`` (column date) names the days of the backtest: each of their months
    has a row per strategy, with zeros and a NULL ``roi_pct`` if nothing was bet.
    Equity starts anew each month. Undated bets belong to no month.
    """
    def month(df: DataFrame) -> DataFrame:
        return df.where("date IS NOT NULL").withColumn("month", F.trunc("date", "month"))

    keys = ["strategy", "month"]
    bets = month(settled)
    totals = bets.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bets"), F.count(F.when(F.col("won") == 1, 1)).alias("wins"),
        F.sum("stake").alias("staked"), F.sum("profit").alias("profit"))
    rows = month(dates).select("month").distinct().select(
        F.explode(F.array(*[F.lit(s) for s in STRATEGIES])).alias("strategy"), "month")
    found = rows.join(totals, keys, "left").join(max_drawdown(bets, tuple(keys)), keys, "left")
    amounts = {c: F.round(F.coalesce(c, F.lit(0.0)), 2) for c in ("staked", "profit", "max_drawdown")}
    return found.select(
        *keys, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("bets", "wins")],
        amounts["staked"].alias("staked"), amounts["profit"].alias("profit"),
        F.round(F.try_divide(100.0 * F.col("profit"), F.col("staked")), 2).alias("roi_pct"),
        amounts["max_drawdown"].alias("max_drawdown"))


def roi_intervals(settled: DataFrame, resamples: int = 20_000, seed: int = 7) -> DataFrame:
    """Return on investment per strategy with a 95% interval from resampling whole days of bets.

    Bets of one day share its races and weather, so days are drawn, not bets.
    Only day totals reach the task of a strategy; their number is bounded by the
    calendar. Totals are rounded to a millionth, so that the order in which they
    were added leaves no trace. Undated bets count as one day.
    """
    days = settled.groupBy("strategy", "date").agg(
        F.count(F.lit(1)).alias("bets"), F.round(F.sum("stake"), 6).alias("stake"), F.round(F.sum("profit"), 6).alias("profit"))

    def interval(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", na_position="last")
        stake, profit = rows["stake"].to_numpy(), rows["profit"].to_numpy()
        n, rng = len(rows), np.random.default_rng(seed)
        values = []
        for start in range(0, resamples, 1000):
            drawn = rng.multinomial(n, np.full(n, 1.0 / n), size=min(1000, resamples - start))
            values.append((drawn * profit).sum(axis=1) / (drawn * stake).sum(axis=1))
        lo, hi = np.percentile(np.concatenate(values), [2.5, 97.5])
        return pd.DataFrame({"strategy": [rows["strategy"].iloc[0]], "bets": [rows["bets"].sum()], "days": [n],
                             "roi": [profit.sum() / stake.sum()], "lo": [lo], "hi": [hi]})

    return days.groupBy("strategy").applyInPandas(
        interval, "strategy string, bets long, days long, roi double, lo double, hi double")


def compare_strategies(summary: DataFrame) -> DataFrame:
    """Strategy totals rounded for reporting (half away from zero); NULLs stay NULL."""
    return summary.select(
        "strategy", "bets", "wins",
        F.round("hit_rate", 4).alias("hit_rate"),
        F.round("staked", 2).alias("staked"),
        F.round("returned", 2).alias("returned"),
        F.round("profit", 2).alias("profit"),
        F.round(F.col("roi") * 100.0, 2).alias("roi_pct"),
        F.round("max_drawdown", 2).alias("max_drawdown"),
    )


def value_picks(priced: DataFrame, min_edge: float = 0.05, top: int = 10) -> DataFrame:
    """The ``top`` runners by edge among ``edge >= min_edge``, ranked from 1."""
    rows = priced.filter(F.col("edge") >= min_edge).orderBy(
        F.desc("edge"), F.asc("race_id"), F.asc_nulls_last("horse_no"), F.asc("horse_id")
    ).limit(top)
    w = Window.orderBy(F.desc("edge"), F.asc("race_id"), F.asc_nulls_last("horse_no"), F.asc("horse_id"))
    return rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "race_id", "horse_id", "win_odds", "model_prob", "fair_market_prob", "edge", "confidence",
    )
