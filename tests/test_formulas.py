"""Pricing formulas on small books and rows built here."""

import math

import pytest
from pyspark.sql import functions as F

from paddock.functions import odds as fo
from paddock.operators import market

BOOK = [1.8, 3.5, 5.0, 8.0, 15.0, 26.0]


def _book(spark, odds, race_id=1):
    return spark.createDataFrame(
        [(race_id, i + 1, 100 + i, o) for i, o in enumerate(odds)], "race_id long, horse_no long, horse_id long, win_odds double"
    )


def _probs(df):
    return [r["fair_market_prob"] for r in df.orderBy("horse_no").collect()]


def test_implied_prob_and_fair_odds(spark):
    df = spark.createDataFrame([(2.0, 0.5), (4.0, 0.3), (10.0, 0.2), (None, 0.0), (1.0, None)], "o double, p double")
    rows = df.select(fo.implied_prob("o").alias("ip"), fo.fair_odds("p").alias("fo")).collect()
    assert [r.ip for r in rows] == [0.5, 0.25, 0.1, None, None]
    assert rows[0].fo == 2.0 and abs(rows[1].fo - 3.333333) < 1e-6 and rows[2].fo == 5.0
    assert math.isinf(rows[3].fo) and rows[4].fo is None


def test_expected_value_and_kelly(spark):
    df = spark.createDataFrame([(0.5, 2.5), (0.4, 2.0), (0.1, 2.0), (0.6, 3.0), (0.6, None), (None, 3.0)], "p double, o double")
    rows = df.select(
        fo.expected_value("p", "o").alias("ev"), fo.kelly_stake("p", "o", 1.0, 0.10).alias("k")
    ).collect()
    assert abs(rows[0].ev - 0.25) < 1e-12 and abs(rows[1].ev + 0.2) < 1e-12
    assert rows[1].k == 0 and rows[2].k == 0
    assert abs(rows[3].k - 0.10) < 1e-12
    assert rows[4].k == 0.0 and rows[5].k is None


def test_confidence(spark):
    df = spark.createDataFrame([(0.4, 0.35, 10, 20), (0.9, 0.01, 2, 0), (None, 0.2, 5, 3)], "p double, m double, n long, h long")
    rows = df.select(fo.confidence_score("p", "m", "n", "h").alias("c")).collect()
    assert abs(rows[0].c - 60.778126) < 1e-6
    assert 0 <= rows[1].c <= 100
    assert rows[2].c is None


def test_book_margin_and_multiplicative(spark):
    df = _book(spark, BOOK)
    margin = market.book_margin(df).first()
    assert abs(margin.booksum - 1.271398) < 1e-6 and margin.overround_pct > 0 and margin.priced_runners == 6
    probs = _probs(market.devig_multiplicative(df))
    expected = [0.436964, 0.224724, 0.157307, 0.098317, 0.052436, 0.030251]
    assert all(abs(a - b) < 1e-6 for a, b in zip(probs, expected))


def test_power_and_shin_match_published_book(spark):
    df = _book(spark, BOOK)
    power = market.devig_power(df)
    assert abs(power.first().k - 1.202266866) < 1e-7
    assert all(abs(a - b) < 1e-6 for a, b in zip(_probs(power), [0.493281, 0.221761, 0.144428, 0.082081, 0.038550, 0.019899]))
    shin = market.devig_shin(df)
    assert abs(shin.first().z - 0.060974285) < 1e-7
    assert all(abs(a - b) < 1e-6 for a, b in zip(_probs(shin), [0.477018, 0.231029, 0.153432, 0.086452, 0.036648, 0.015420]))
    mult = _probs(market.devig_multiplicative(df))
    shin_p = _probs(shin)
    assert shin_p[0] >= mult[0] and shin_p[-1] <= mult[-1]


@pytest.mark.parametrize("method", ["multiplicative", "power", "shin"])
def test_edge_books(spark, method):
    books = (
        _book(spark, [None, None], 1)
        .unionByName(_book(spark, [2.5], 2))
        .unionByName(_book(spark, [3.0, 3.0], 3))
        .unionByName(_book(spark, [2.0, None, 3.0, 6.0], 4))
        .unionByName(_book(spark, BOOK, 5))
        .unionByName(_book(spark, BOOK + BOOK, 6))
    )
    out = market.devig(books, method)
    by_race = {}
    for r in out.collect():
        by_race.setdefault(r.race_id, []).append((r.horse_no, r.fair_market_prob))
    assert all(p == 0.0 for _, p in by_race[1])
    assert abs(by_race[2][0][1] - 1.0) < 1e-9
    assert all(abs(p - 0.5) < 1e-9 for _, p in by_race[3])
    missing = dict(by_race[4])[2]
    assert missing < 1e-6
    for race in (2, 3, 4, 5, 6):
        assert abs(sum(p for _, p in by_race[race]) - 1.0) < 1e-6
        assert all(p >= 0 and not math.isnan(p) for _, p in by_race[race])


def test_unknown_method_is_an_error(spark):
    with pytest.raises(ValueError):
        market.devig(_book(spark, BOOK), "bogus")


def test_shin_falls_back_for_underround(spark):
    out = market.devig_shin(_book(spark, [2.5, 3.5, 5.0])).collect()
    assert all(r.fallback for r in out) and all(r.z is None for r in out)
    assert abs(sum(r.fair_market_prob for r in out) - 1.0) < 1e-9


def test_risk_flags_null_inputs_are_false(spark):
    df = spark.createDataFrame(
        [(0.5, 2.08, 0.45, 2, 14), (None, None, None, None, None)],
        "model_prob double, win_odds double, fair_market_prob double, horse_runs long, field_size long",
    )
    rows = df.select(*[c.alias(n) for n, c in market.risk_flags().items()]).collect()
    assert rows[0].thin_edge and rows[0].low_history and rows[0].large_field and not rows[0].longshot
    assert not any(rows[1][f] for f in market.RISK_FLAGS)
    assert F is not None
