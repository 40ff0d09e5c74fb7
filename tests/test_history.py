"""Point-in-time history against a small worked example and against plain windows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators import cleaning, history
from paddock.session import tasks_for
from tests.frames import diff

SCHEMA = "race_id long, date date, horse_no long, horse_id long, jockey_id long, trainer_id long, result long, won int"


def _history_rows():
    d = dt.date
    rows = [
        (1, d(2020, 1, 1), 1, 10, 1, 7, 1),
        (1, d(2020, 1, 1), 2, 11, 1, 7, 2),
        (1, d(2020, 1, 1), 3, 12, 1, 8, 3),
        (2, d(2020, 1, 11), 1, 10, 1, 7, 2),
        (2, d(2020, 1, 11), 2, 12, 1, None, 1),
        (3, d(2020, 2, 1), 1, 10, 1, 7, None),
        (3, d(2020, 2, 1), 2, 11, 1, 8, 1),
        (4, d(2020, 2, 8), 1, 10, 1, 7, 1),
        (4, d(2020, 2, 8), 2, 12, 1, None, 2),
    ]
    return [(r, dt_, hn, h, j, t, res, 1 if res == 1 else 0) for r, dt_, hn, h, j, t, res in rows]


@pytest.fixture(scope="module")
def worked(spark):
    return spark.createDataFrame(_history_rows(), SCHEMA)


def test_worked_example_row_history(spark, worked):
    out = history.all_history(worked, mode="row").orderBy("race_id", "horse_no").collect()
    assert [r.horse_runs for r in out] == [0, 0, 0, 1, 1, 2, 1, 3, 2]
    assert [round(r.horse_win_rate, 6) for r in out] == [0, 0, 0, 1, 0, 0.5, 0, round(1 / 3, 6), 0.5]
    assert [round(r.horse_place_rate, 6) for r in out] == [0, 0, 0, 1, 1, 1, 1, round(2 / 3, 6), 1]
    assert [r.horse_form_pos_3 for r in out] == [None, None, None, 1.0, 3.0, 1.5, 2.0, 1.5, 2.0]
    assert [r.horse_days_since for r in out] == [9999, 9999, 9999, 10, 10, 21, 31, 7, 28]
    trainer_row = [round(r.trainer_win_rate, 6) for r in out]
    assert trainer_row == [0, 1, 0, 0.5, 0, round(1 / 3, 6), 0, 0.25, 0]


def test_worked_example_race_history(spark, worked):
    out = history.prior_career(worked, mode="race").orderBy("race_id", "horse_no").collect()
    assert [round(r.trainer_win_rate, 6) for r in out] == [0, 0, 0, 0.5, 0, round(1 / 3, 6), 0, 0.25, 0]
    assert [r.trainer_runs for r in out] == [0, 0, 0, 2, 0, 3, 1, 4, 0]


def _random_rows(n_races=300, seed=5):
    rng = random.Random(seed)
    rows = []
    base = dt.date(2020, 1, 1)
    for race in range(1, n_races + 1):
        date = None if rng.random() < 0.02 else base + dt.timedelta(days=rng.randrange(40))
        field = rng.randrange(1, 9)
        for hn in range(1, field + 1):
            horse = rng.randrange(60)
            jockey = 100 if rng.random() < 0.4 else (None if rng.random() < 0.05 else rng.randrange(20))
            trainer = rng.choice([200, 201, None, rng.randrange(30)])
            result = rng.choice([hn, hn, None, 99])
            won = None if result is None and rng.random() < 0.5 else (1 if result == 1 else 0)
            row = (race, date, None if rng.random() < 0.03 else hn, horse, jockey, trainer, result, won)
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
    return rows


def _plain(df, key, prefix, w):
    order = [F.asc_nulls_last("date"), F.asc("race_id"), F.asc_nulls_last("horse_no"), F.asc("horse_id")]
    win = Window.partitionBy(key).orderBy(*order)
    before = win.rowsBetween(Window.unboundedPreceding, -1)
    n = F.count(F.lit(1)).over(before)
    wins = F.coalesce(F.sum(F.when(F.col("won") == 1, 1).otherwise(0)).over(before), F.lit(0))
    masked = F.col(key).isNull()
    return df.select(
        "race_id", "horse_no", "horse_id", key,
        F.when(masked, 0).otherwise(n).alias("runs"),
        F.when(masked | (n == 0), 0.0).otherwise(wins / n).alias("rate"),
        F.when(masked, None).otherwise(F.avg("result").over(win.rowsBetween(-w, -1))).alias("form"),
    )


@pytest.mark.parametrize("key,prefix,w", [("horse_id", "horse", 3), ("jockey_id", "jockey", 20), ("trainer_id", "trainer", 20)])
def test_blocked_history_equals_plain_window(spark, key, prefix, w):
    # Made-up rows: a hot jockey and two hot trainers, NULL keys, dates and horse numbers, repeated rows.
    df = spark.createDataFrame(_random_rows(), SCHEMA).repartition(7)
    ours = history.entity_history(df, key, prefix, form_window=w).select(
        "race_id", "horse_no", "horse_id", key, F.col(f"{prefix}_runs").alias("runs"),
        F.col(f"{prefix}_win_rate").alias("rate"), F.col(f"{prefix}_form_pos_{w}").alias("form"),
    )
    expect = _plain(df, key, prefix, w)

    assert diff(ours.collect(), expect.collect(), digits=9) == ""


def test_race_history_never_sees_same_race(spark):
    df = spark.createDataFrame(_random_rows(seed=9), SCHEMA)
    out = history.prior_career(df, mode="race")
    same = out.groupBy("race_id", "jockey_id").agg(F.countDistinct("jockey_runs").alias("k")).filter("k > 1")
    assert same.count() == 0


def test_mutating_a_race_does_not_move_its_own_features(spark):
    rows = _random_rows(seed=11)
    target = 150
    changed = [(r[0], r[1], r[2], r[3], r[4], r[5], (None if r[0] >= target else r[6]), (None if r[0] >= target else r[7])) for r in rows]
    a = history.prior_career(spark.createDataFrame(rows, SCHEMA), mode="race").filter(F.col("race_id") == target)
    b = history.prior_career(spark.createDataFrame(changed, SCHEMA), mode="race").filter(F.col("race_id") == target)
    dates = {r[0]: r[1] for r in rows}
    later_same_day = [r for r in dates if dates.get(r) == dates[target] and r < target]
    if not later_same_day:
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_histories_shuffle_only_the_columns_they_need(spark):
    row = (1, 1, 1, 1, 1, dt.date(2020, 1, 1), 0, 2, "as given")
    df = spark.createDataFrame(
        [row], "race_id long, horse_no long, horse_id long, jockey_id long, trainer_id long, date date, won int, result int, note string")
    plan = history.all_history(df)._jdf.queryExecution().optimizedPlan().toString()
    # The window of an entity's day reads no column but its own: the note stays with the row.
    days = [line for line in plan.splitlines() if "_block_date" in line]
    assert days and not any("note" in line for line in days)
    assert history.all_history(df).first()["note"] == "as given"


def test_few_busy_entities_among_many_equal_plain_windows(spark, monkeypatch):
    # Only the hot jockey of the made-up rows is split into days; the others' careers stay in one piece.
    monkeypatch.setattr(history, "BUSY_SHARE", 0.3)
    df = spark.createDataFrame(_random_rows(seed=3), SCHEMA).repartition(5)
    busy = history._busy_keys(df, ["jockey_id"]).first()[0]
    assert 100 in busy and len(busy) <= 4
    ours = history.all_history(df).select(
        "race_id", "horse_no", "horse_id", "jockey_id", F.col("jockey_runs").alias("runs"), F.col("jockey_win_rate").alias("rate"),
        F.col("jockey_form_pos_20").alias("form"))
    assert diff(ours.collect(), _plain(df, "jockey_id", "jockey", 20).collect(), digits=9) == ""


def test_rows_with_histories_lie_by_race(spark):
    rows = history.all_history(spark.createDataFrame(_random_rows(20), SCHEMA))
    by_race = rows.withColumn("runners", F.count(F.lit(1)).over(Window.partitionBy("race_id")))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (rows, by_race)]
    assert shuffles[0] == shuffles[1]


def test_histories_are_the_same_over_any_number_of_tasks(spark):
    rows = spark.range(300).selectExpr(
        "id DIV 6 AS race_id", "id % 6 + 1 AS horse_no", "id * 7 % 40 AS horse_id", "id % 3 AS jockey_id", "id % 5 AS trainer_id",
        "date_add(DATE'2020-01-01', CAST(id DIV 12 AS int)) AS date", "CAST(id % 6 = 2 AS int) AS won", "(id + 4) % 6 + 1 AS result")
    for mode in ("row", "race"):
        usual, dealt = history.all_history(rows, mode), history.all_history(rows, mode, tasks=11)
        assert sorted(map(str, usual.collect())) == sorted(map(str, dealt.collect()))


def test_many_rows_get_more_tasks_than_the_session_sets(spark):
    assert tasks_for(spark, 1_000) is None
    assert tasks_for(spark, 2_000_000) == 20
    races = spark.createDataFrame([(1, "ST")], "race_id long, venue string")
    runs = spark.range(50).selectExpr("id % 9 AS race_id", "id AS horse_id", "1 AS won", "1L AS result", "2.0D AS win_odds")
    table = cleaning.load_tables(races, runs, persist=False, tasks=20)
    assert table.rdd.getNumPartitions() == 20 and table.count() == 50
