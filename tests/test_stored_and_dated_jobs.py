"""Jobs that keep results for later or must not look ahead, on the smallest tables and copies with changed outcomes."""

import pytest
from pyspark.sql import functions as F

from paddock.operators.cleaning import typed_table
from paddock.plans import ingest, market, models, text
from paddock.plans.workspace import Workspace

CARD_DATE = "2019-08-21"


def changed_copy(spark, source, path, later):
    """The tables of ``source`` with every outcome of races for which ``later`` (on date) holds turned around."""
    dates = spark.read.parquet(f"{source}/races.parquet").groupBy("race_id").agg(F.min("date").alias("date"))
    runs = spark.read.parquet(f"{source}/runs.parquet")
    hit = F.coalesce(F.expr(later), F.lit(False))
    out = runs.join(dates, "race_id", "left").withColumns({
        "result": F.when(hit, 15 - F.col("horse_no")).otherwise(F.col("result")),
        "won": F.when(hit, (F.col("horse_no") == 1).cast("int")).otherwise(F.col("won"))})
    out.select(*runs.columns).write.parquet(f"{path}/runs.parquet")
    for name in ("races", "race_feed", "runner_feed"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_later_years_change_no_earlier_fold(spark, sf_small, tmp_path):
    other = changed_copy(spark, sf_small, tmp_path, "year(date) >= 2018")
    folds = [{r.test_year: r for r in models.walk_forward_backtest(spark, folder, rounds=1).collect()} for folder in (sf_small, other)]
    assert sorted(folds[0]) == [2016, 2017, 2018, 2019]
    for year in (2016, 2017):
        assert tuple(folds[0][year]) == pytest.approx(tuple(folds[1][year]))
    assert folds[0][2018].favourite_roi != folds[1][2018].favourite_roi
    assert all(a.n_train + a.n_test == b.n_train for a, b in zip(list(folds[0].values()), list(folds[0].values())[1:], strict=False))


def test_csv_files_give_the_rows_of_parquet(spark, sf_small, tmp_path):
    for name in ("races", "runs"):
        df = spark.read.parquet(f"{sf_small}/{name}.parquet")
        odd = F.coalesce(F.col("race_id") % 2 == 1, F.lit(False))
        for rows in (df.where(odd), df.where(~odd).select(*reversed(df.columns)).withColumnRenamed("race_id", "raceId")):
            kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
            rows.write.mode("append").options(header=True, escape='"', **kept).csv(f"{tmp_path}/{name}.csv")
    with pytest.raises(ValueError, match="no column horse_id"):
        typed_table(spark.createDataFrame([("1",)], "raceId string"), "runs")
    for name in ("races", "runs"):
        found = Workspace.of(spark, str(tmp_path)).table(name)
        wanted = spark.read.parquet(f"{sf_small}/{name}.parquet")
        wanted = wanted.select(*[F.nanvl(c, F.lit(None)).alias(c) if kind == "double" else F.col(c) for c, kind in wanted.dtypes])
        assert found.dtypes == wanted.dtypes
        assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
    assert ingest.load_tables(spark, str(tmp_path)).count() == ingest.load_tables(spark, sf_small).count()


def test_race_card_prices_stored_runners_without_repeating_the_merge(spark, sf_small, monkeypatch):
    plans, price = [], Workspace.priced_table

    def priced_table(self, table, *options):
        plans.append(table._jdf.queryExecution().optimizedPlan().toString())
        return price(self, table, *options)

    monkeypatch.setattr(Workspace, "priced_table", priced_table)
    assert market.race_day_card(spark, sf_small).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0]
