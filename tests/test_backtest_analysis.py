"""Monthly totals, return intervals, calibration, forecast scores and result audits on rows built here."""

import datetime as dt
import random

import numpy as np
import pytest

from paddock.operators import audit, ledger, market
from paddock.plans import models

BET_SCHEMA = "strategy string, race_id long, horse_no long, horse_id long, date date, edge double, stake double, win_odds double, won int"


def _bets(spark, seed=5, n=300):
    rng = random.Random(seed)
    rows = [(rng.choice(ledger.STRATEGIES[:2]), i, 1, i, dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(80)),
             0.1, 1.0, rng.choice([2.0, 4.0, 8.0]), int(rng.random() < 0.3)) for i in range(n)]
    return ledger.settle_bets(spark.createDataFrame(rows, BET_SCHEMA))


def test_method_gap_of_a_known_book(spark):
    odds = [1.8, 3.5, 5.0, 8.0, 15.0, 26.0]
    rows = [(1, o) for o in odds] + [(2, None), (2, None), (3, 2.5), (4, 2.0), (4, None), (4, 3.0)]
    races = spark.createDataFrame(rows, "race_id long, win_odds double")
    found = {r.race_id: (r.priced_runners, r.max_gap) for r in market.method_gaps(races).collect()}
    assert found[1][0] == 6 and abs(found[1][1] - 0.056317) < 1e-6
    assert found[2] == (0, 0.0) and found[3] == (1, 0.0)
    methods = [{(r.win_odds): r.fair_market_prob for r in market.devig(races.where("race_id = 4"), m).collect()} for m in market.METHODS]
    widest = max(max(m[o] for m in methods) - min(m[o] for m in methods) for o in methods[0])
    assert found[4][0] == 2 and abs(found[4][1] - (widest if widest >= 1e-6 else 0)) < 1e-12


def test_months_restart_equity_and_add_up(spark):
    settled = _bets(spark)
    dates = spark.createDataFrame([(dt.date(2021, m, 9),) for m in (1, 2, 3, 4)] + [(None,)], "date date")
    months = ledger.strategy_by_month(settled, dates).collect()
    assert len(months) == 16
    rows = settled.orderBy("date", "race_id").collect()
    for m in months:
        profits = [r.profit for r in rows if r.strategy == m.strategy and r.date.replace(day=1) == m.month]
        equity = np.cumsum(profits) if profits else np.zeros(1)
        assert m.bets == len(profits) and abs(m.profit - sum(profits)) < 0.006
        assert abs(m.max_drawdown - np.max(np.maximum.accumulate(equity) - equity)) < 0.006
        assert (m.roi_pct is None) == (not profits)


def test_return_interval_resamples_days_and_ignores_layout(spark):
    settled = _bets(spark)
    first = {r.strategy: r for r in ledger.roi_intervals(settled).collect()}
    again = {r.strategy: r for r in ledger.roi_intervals(settled.repartition(7, "win_odds")).collect()}
    assert first == again and len(first) == 2
    rng = np.random.default_rng(99)
    for name, got in first.items():
        days = {}
        for r in settled.where(f"strategy = '{name}'").collect():
            days.setdefault(r.date, []).append(r.profit)
        groups = list(days.values())
        values = []
        for _ in range(4000):
            drawn = [groups[i] for i in rng.integers(0, len(groups), len(groups))]
            values.append(sum(map(sum, drawn)) / sum(map(len, drawn)))
        lo, hi = np.percentile(values, [2.5, 97.5])
        assert got.days == len(groups) and got.lo < got.roi < got.hi
        assert abs(got.lo - lo) < 0.1 * (hi - lo) and abs(got.hi - hi) < 0.1 * (hi - lo)
    one_day = settled.limit(1)
    only = ledger.roi_intervals(one_day).first()
    assert only.days == 1 and only.lo == only.hi == only.roi
    assert ledger.roi_intervals(settled.limit(0)).isEmpty()


def test_contradicting_results_are_named(spark):
    rows = [
        (1, 1, 11, 1, 1), (1, 2, 12, 2, 0), (1, 2, 12, 2, 0),      # sound, with a repeated row
        (2, 1, 21, 2, 0), (2, 2, 22, 3, 0),                        # nobody won
        (3, 1, 31, 1, 1), (3, 2, 32, 1, 1),                        # two winners
        (4, 1, 41, 1, 0), (4, 2, 42, 2, 0),                        # winner not marked as such
        (5, 1, 51, 1, 1), (5, 1, 51, 4, 0),                        # one horse, two results
        (6, 1, 61, 1, 1), (7, 1, 71, None, None), (8, None, 81, 1, None),
    ]
    table = spark.createDataFrame(rows, "race_id long, horse_no long, horse_id long, result long, won int")
    races = spark.createDataFrame([(1, 1), (2, None), (4, 1), (6, 9), (8, 3)], "race_id long, win_combination1 long")
    found = {r.race_id: r.issues for r in audit.contradicting_results(table, races).collect()}
    assert found == {2: ["no_winner"], 3: ["many_winners"], 4: ["won_mismatch"], 5: ["changed_result"], 6: ["settlement_mismatch"]}


def test_unknown_options_are_refused():
    with pytest.raises(ValueError):
        models.Options(objective="guess")
    with pytest.raises(ValueError):
        models.Options(devig_method="guess")
