"""Backtest ledger, equity and drawdown, and evaluation metrics on rows built here."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import ledger

BET_SCHEMA = "strategy string, race_id long, horse_no long, horse_id long, date date, edge double, stake double, win_odds double, won int"


def test_drawdown_starts_from_first_equity(spark):
    day = dt.date(2021, 5, 1)
    bets = spark.createDataFrame(
        [("value_flat", i, 1, i, day + dt.timedelta(days=i), 0.1, 1.0, 5.0, 1 if i == 4 else 0) for i in range(1, 6)],
        BET_SCHEMA,
    )
    settled = ledger.settle_bets(bets)
    curve = [r.equity for r in ledger.equity_curve(settled).orderBy("seq").collect()]
    assert curve == [-1.0, -2.0, -3.0, 1.0, 0.0]
    assert ledger.max_drawdown(settled).first().max_drawdown == 2.0


def test_blocked_equity_equals_running_sum(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        date = None if rng.random() < 0.03 else dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(30))
        rows.append((rng.choice(["a", "b"]), rng.randrange(50), rng.randrange(1, 12), rng.randrange(100), date,
                     rng.choice([None, rng.random()]), 1.0, rng.choice([1.5, 2.0, 5.5]), rng.choice([0, 1, None])))
    settled = ledger.settle_bets(spark.createDataFrame(rows, BET_SCHEMA).repartition(5))
    order = [F.asc_nulls_last("date"), "race_id", F.desc_nulls_last("edge"), F.asc_nulls_last("horse_no"), "horse_id"]
    w = Window.partitionBy("strategy").orderBy(*order)
    plain = settled.select("strategy", F.row_number().over(w).alias("seq"),
                           F.sum("profit").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("equity"))
    ours = ledger.equity_curve(settled).select("strategy", "seq", "equity")
    a = sorted((r.strategy, r.seq, round(r.equity, 9)) for r in ours.collect())
    b = sorted((r.strategy, r.seq, round(r.equity, 9)) for r in plain.collect())
    assert a == b
    dd = {r.strategy: r.max_drawdown for r in ledger.max_drawdown(settled).collect()}
    for s in ("a", "b"):
        eq = np.array([e for st, _, e in b if st == s])
        assert abs(dd[s] - float(np.max(np.maximum.accumulate(eq) - eq))) < 1e-9


def test_summary_lists_strategies_without_bets(spark):
    bets = spark.createDataFrame([("value_flat", 1, 1, 1, dt.date(2021, 1, 1), 0.2, 1.0, 3.0, 1)], BET_SCHEMA)
    summary = {r.strategy: r for r in ledger.strategy_summary(ledger.settle_bets(bets)).collect()}
    assert set(summary) == set(ledger.STRATEGIES)
    empty = summary["model_top_flat"]
    assert empty.bets == 0 and empty.hit_rate is None and empty.roi is None and empty.max_drawdown == 0.0
    assert summary["value_flat"].profit == 2.0


def _metric_frame(spark):
    races = [[0.5, 0.3, 0.2], [0.4, 0.3, 0.2, 0.1], [0.6, 0.4]]
    winners = [0, 3, None]
    rows = []
    for r, (probs, win) in enumerate(zip(races, winners)):
        for i, p in enumerate(probs):
            rows.append((r, i + 1, 100 * r + i, p, 1 if i == win else 0))
    return spark.createDataFrame(rows, "race_id long, horse_no long, horse_id long, model_prob double, won int")


def test_drawdown_is_that_of_the_equity_curve_and_shuffles_bets_once(spark):
    bets = spark.range(400).select(
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("strategy"), F.col("id").alias("race_id"), F.lit(1).alias("horse_no"),
        F.col("id").alias("horse_id"), F.expr("date_add(DATE'2019-01-01', CAST(id DIV 9 AS INT))").alias("date"),
        F.lit(0.1).alias("edge"), (F.pmod(F.hash("id"), F.lit(7)) - 3.0).alias("profit"))
    expected = {}
    for r in ledger.equity_curve(bets).orderBy("strategy", "seq").collect():
        peak, fall = expected.get(r.strategy, (r.equity, 0.0))
        peak = max(peak, r.equity)
        expected[r.strategy] = peak, max(fall, peak - r.equity)
    found = ledger.max_drawdown(bets)
    assert {r.strategy: r.max_drawdown for r in found.collect()} == {k: fall for k, (_, fall) in expected.items()}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
