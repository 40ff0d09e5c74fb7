"""The whole corpus pipeline on made-up documents with missing and repeated ids and columns of awkward names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import exact_dedup, simhash, suffix_tree

DOCS = "doc_id long, text string, source string, row string, _number string, _toxicity string, _null string, fp int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts c0 to c59, then toxic ones, copies, near copies and one with a benchmark passage, all words invented."""
    rng = random.Random(8)
    salad = [f"w{''.join(rng.choices('abcdefgh', k=4))}" for _ in range(900)]
    text = lambda *more: " ".join([*rng.choices(salad, k=150), *more])
    clean = [text(f"c{i}") for i in range(60)]
    toxic = [text("vile", "nasty", "foul") for _ in range(40)]
    item = " ".join(rng.choices(salad, k=30))
    rows = [(i if i % 3 else None, t, "ab"[i % 2], "r", "n", "t", "u", 1) for i, t in enumerate(clean)]
    rows += [(500 + i, t, "a", "r", "n", "t", "u", 1) for i, t in enumerate(toxic)]
    rows += [(None, clean[0], "a", "r", "n", "t", "u", 2), (7, clean[1], None, "r", "n", "t", "u", 2), (None, clean[3] + " .", "b", "r", "n", "t", "u", 2)]
    rows += [(None, f"x {item} y", "b", "r", "n", "t", "u", 3), (1, f"z {item}", "b", "r", "n", "t", "u", 3)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(500 + i, 0, 1) for i in range(30)] + [(i, 1, 0) for i in range(60) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_clean_documents_pass_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    marks = lambda df: sorted(w for r in df.collect() for w in r.text.split() if w[0] == "c")
    everyone = sorted(f"c{i}" for i in range(60))
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert [f.name for f in docs.schema] == [c.split()[0] for c in DOCS.split(", ")]
        assert docs.agg(F.min("_number"), F.min("_toxicity"), F.min("_null")).first() == ("n", "t", "u")
        left.append(docs.count())
    # 40 toxic ones, 2 copies, 1 near copy and 2 with the benchmark passage go.
    assert left == [65, 63, left[2], left[3]] and left[2] in (62, 63) and left[3] == left[2] - 2
    assert set(marks(docs)) == set(everyone)
    mixed = corpus_pipeline.run(spark, folder)
    assert set(marks(mixed)) <= set(everyone) and mixed.count() > 60 * 150 / 256


def test_missing_ids_leave_large_ids_exact(spark):
    large = 9007199254740993
    docs = spark.createDataFrame([(large, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    assert {r.doc_id for r in simhash.near_duplicates(docs).collect()} == {large, None}
    assert {r.doc_id for r in suffix_tree.score_texts(docs, F.lit(False)).collect()} == {large, None}
    assert {r.doc_id for r in exact_dedup.exact_copies(docs).collect()} == {large, None}
