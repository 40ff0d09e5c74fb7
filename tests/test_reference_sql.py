"""Jobs against reference SQL run by DuckDB over the same tables, at sf0.01 and on the odd copy."""

import importlib
import math

import pytest

from paddock.plans.sql import available, reference_sql
from tests.frames import diff, duck

PLAN_MODULES = ["ingest", "features", "market", "backtest", "text", "feeds", "models"]
# Which of several equal runners of a race is bet on is open; races with repeated runners are left out for these.
PICKS = {"bets_model_top", "bets_favourite", "bets_value_flat", "bets_value_kelly", "settle_bets"}
HISTORY_AGGREGATES = {
    "ranking_metrics", "probability_metrics", "compare_strategies", "strategy_summary", "max_drawdown",
    "calibration_table",
}
REL_TOL = 1e-6


def _job(name):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"paddock.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-6)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    sf_dir = str(data_root / folder)
    con = duck(sf_dir)
    df = _job(name)(spark, sf_dir)
    rows = df.collect()
    cursor = con.execute(reference_sql(name))
    cols = [c[0] for c in cursor.description]
    ref = cursor.fetchall()
    assert cols == df.columns
    if name in HISTORY_AGGREGATES:
        key = 0 if cols[0] == "strategy" else None
        a = sorted(rows, key=lambda r: r[0]) if key == 0 else rows
        b = sorted(ref, key=lambda r: r[0]) if key == 0 else ref
        assert len(a) == len(b)
        for ra, rb in zip(a, b):
            assert all(_close(x, y) for x, y in zip(ra, rb)), (ra, rb)
    elif name == "equity_curve":
        last = {}
        for r in ref:
            if r[1] >= last.get(r[0], (0, None))[0]:
                last[r[0]] = (r[1], r[5])
        ours = {r.strategy: (r.seq, r.equity) for r in df.groupBy("strategy").agg({"seq": "max"}).join(
            df, ["strategy"]).where("seq = `max(seq)`").collect()}
        assert set(ours) == set(last)
        for s in last:
            assert ours[s][0] == last[s][0] and _close(ours[s][1], last[s][1])
    else:
        if name in PICKS:
            repeated = {r[0] for r in con.execute(
                "SELECT race_id FROM runs WHERE race_id IS NOT NULL AND horse_id IS NOT NULL "
                "GROUP BY race_id, horse_id HAVING count(*) > 1").fetchall()}
            i = cols.index("race_id")
            rows = [r for r in rows if r[i] not in repeated]
            ref = [r for r in ref if r[i] not in repeated]
        assert diff(rows, ref) == ""
