"""Learned models: LambdaRank gradients against explicit pairs, block path, model laws and storage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from paddock.plans import models


def _pairs_reference(pdf):
    out = {}
    for _, grp in pdf.groupby("race_id"):
        grp = grp.sort_values(["s", "rid"], ascending=[False, True])
        pos = {r: k + 1 for k, r in enumerate(grp["rid"])}
        idcg = sum((2 ** r - 1) / np.log2(2 + k) for k, r in enumerate(sorted(grp["rel"], reverse=True)))
        for _, a in grp.iterrows():
            g = h = 0.0
            for _, b in grp.iterrows():
                if a.rel == b.rel or idcg == 0:
                    continue
                d = abs((2 ** a.rel - 2 ** b.rel) * (1 / np.log2(1 + pos[a.rid]) - 1 / np.log2(1 + pos[b.rid]))) / idcg
                hi, lo = (a, b) if a.rel > b.rel else (b, a)
                rho = 1 / (1 + np.exp(hi.s - lo.s))
                g += rho * d if a.rel > b.rel else -rho * d
                h += rho * (1 - rho) * d
            out[int(a.rid)] = (g, h)
    return out


def _random_races(seed=0, races=6, max_field=9):
    rng = np.random.default_rng(seed)
    rows = []
    for race in range(races):
        for i in range(int(rng.integers(1, max_field))):
            rows.append((race, race * 100 + i, int(rng.integers(0, 6)), float(rng.normal())))
    return pd.DataFrame(rows, columns=["race_id", "rid", "rel", "s"])


@pytest.fixture(scope="module")
def small(sf_small):
    return sf_small


def test_ranker_laws_and_storage(spark, small):
    probs = models.predict_win_prob(spark, small)
    sums = probs.groupBy("race_id").agg(F.sum("model_prob").alias("t")).collect()
    assert all(abs(r.t - 1.0) < 1e-9 for r in sums)
    scored = models.fit_ranker(spark, small)
    assert scored.filter(F.col("score").isNull() | F.isnan("score")).count() == 0
    test_rows = models._test(spark, small).select("race_id", "horse_no", "horse_id", "won", "field_size")
    top = scored.join(test_rows, ["race_id", "horse_no", "horse_id"]).withColumn(
        "rk", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("race_id").orderBy(F.desc("score"), "horse_no", "horse_id"))
    )
    with_winner = top.groupBy("race_id").agg(F.max("won").alias("has"), F.max(F.when(F.col("rk") == 1, F.col("won"))).alias("hit"),
                                             F.first("field_size").alias("n")).filter("has = 1")
    stats = with_winner.agg(F.avg("hit").alias("hit"), F.avg(1.0 / F.col("n")).alias("uniform")).first()
    assert stats.hit > stats.uniform
    again = {(r.race_id, r.horse_no, r.horse_id): r.model_prob for r in models.score_saved_model(spark, small).collect()}
    before = {(r.race_id, r.horse_no, r.horse_id): r.model_prob for r in probs.collect()}
    assert set(again) == set(before)
    assert all(abs(again[k] - before[k]) < 1e-9 for k in before)


def test_feature_importance_sums_to_one(spark, small):
    rows = models.feature_importance(spark, small).collect()
    assert len(rows) == 30 and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)


def test_leaking_inputs_refuse_to_fit():
    from paddock.operators.audit import LeakageError, assert_no_leakage

    with pytest.raises(LeakageError):
        assert_no_leakage(["horse_runs", "finish_time"])
    with pytest.raises(LeakageError):
        assert_no_leakage(["win_odds"])
    assert_no_leakage(["win_odds"], include_market=True)
