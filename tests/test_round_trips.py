"""Values that must pass through parsing, files and embeddings unchanged."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.functions.columns import parse_long
from paddock.operators.history import all_history
from paddock.plans import features, text
from paddock.sources.tables import csv_round_trip


def test_long_ids_above_double_precision(spark):
    values = {"9007199254740993": 9007199254740993, " 9007199254740993.0": 9007199254740993, "3.0": 3, "3.5": None, "1e3": 1000,
              "-7": -7, "x": None, "99999999999999999999": None}
    rows = spark.createDataFrame([(v,) for v in values], "t string").select("t", parse_long("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == values


def test_csv_keeps_padded_text(spark, tmp_path):
    rows = [(1, " ST"), (2, "HV  "), (3, ""), (4, None), (5, 'a "b", c\n d')]
    back = csv_round_trip(spark.createDataFrame(rows, "id int, venue string"), f"{tmp_path}/out")
    assert sorted(map(tuple, back.collect())) == rows


def test_history_does_not_depend_on_the_layout(spark, sf_small):
    from paddock.plans.workspace import Workspace

    runs = Workspace.of(spark, sf_small).runner_table()
    runs = runs.unionByName(runs.limit(300))
    one, two = (all_history(runs.repartition(n, *by)) for n, by in ((3, ["draw"]), (7, ["jockey_id"])))
    assert one.exceptAll(two).isEmpty()


def test_audit_reads_the_feature_table(spark, sf_small):
    rows = features.audit_columns(spark, sf_small).collect()
    assert len(rows) == 30 and not any(r.leak for r in rows)


def test_retrieval_prompts_hold_the_question(spark, sf_small):
    prompts = text.grounded_prompts(spark, sf_small)
    assert prompts.where((F.col("kind") == "rag") & ~F.col("prompt").contains("QUESTION: ")).isEmpty()
