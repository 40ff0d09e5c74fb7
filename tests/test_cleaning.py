"""Cleaning dirty provider values and round-tripping tables through CSV."""

import datetime as dt

from paddock.operators import cleaning
from paddock.session import work_path
from paddock.sources.tables import csv_round_trip


def test_dirty_odds_and_results(spark):
    # Made-up provider text values, some deliberately malformed.
    feed = spark.createDataFrame(
        [("1", "1", "10", "1.0", "1"), ("1", "2", "11", "1.01", "0"), ("1", "3", "12", "999", "-1"),
         ("1", "4", "13", "1000", "99"), ("1", "5", "14", "x", "DNF"), ("1", "6", "15", "NaN", " 2"),
         ("1", "7", "", " 4.5", "3.0"), ("n/a", "8", "16", "12O", "")],
        "raceId string, horseNo string, horseId string, winOdds string, result string",
    ).withColumn("received_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    typed = cleaning.coerce_numeric(cleaning.canonical_columns(feed))
    cleaned = cleaning.clean_odds(cleaning.clean_outcomes(typed)).orderBy("horse_no").collect()
    assert [r.win_odds for r in cleaned] == [None, 1.01, 999.0, None, None, None, 4.5, None]
    assert [r.result for r in cleaned] == [1, None, None, 99, None, 2, 3, None]
    assert [r.won for r in cleaned] == [1, 0, 0, 0, 0, 0, 0, 0]
    kept = cleaning.clean_runs(typed).collect()
    assert len(kept) == 6


def test_dates(spark):
    df = spark.createDataFrame([(" 2019-02-03 ",), ("2019/02/03",), ("2019-02-31",), ("TBC",), ("",), (None,)], "d string")
    got = [r.p for r in df.select(cleaning.parse_date("d").alias("p")).collect()]
    assert got == [dt.date(2019, 2, 3), dt.date(2019, 2, 3), None, None, None, None]


def test_race_dedup_keeps_first_by_all_columns(spark):
    races = spark.createDataFrame(
        [(1, "B", None), (1, "A", 2.0), (1, "A", None), (2, "ST", 1.0), (2, "ST", 1.0), (None, "X", 1.0)],
        "race_id long, venue string, prize double",
    )
    out = sorted(map(tuple, cleaning.clean_races(races).collect()))
    assert out == [(1, "A", 2.0), (2, "ST", 1.0)]


def test_runner_table_keeps_orphans(spark):
    races = spark.createDataFrame([(1, dt.date(2020, 1, 1), "ST")], "race_id long, date date, venue string")
    runs = spark.createDataFrame([(1, 1, 10, 2.0, 1, 1), (2, 1, 11, 3.0, 1, 1), (2, 1, 11, 3.0, 1, 1)],
                                 "race_id long, horse_no long, horse_id long, win_odds double, result long, won int")
    table = cleaning.load_tables(races, runs, persist=False).orderBy("race_id").collect()
    assert [(r.race_id, r.venue, r.field_size) for r in table] == [(1, "ST", 1), (2, None, 2), (2, None, 2)]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up text with separators, quotes, line breaks, empty strings and NULLs.
    df = spark.createDataFrame(
        [(1, 'a, "quoted"\nline', 1.5, dt.date(2020, 1, 1)), (2, "", None, None), (3, None, float("inf"), dt.date(2021, 2, 3))],
        "id long, text string, x double, d date",
    )
    back = csv_round_trip(df, work_path(spark, "csv-test"))
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])
