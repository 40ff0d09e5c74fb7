"""A corpus pipeline: from raw documents to a mixed training corpus.

``STAGES`` lists the steps in order. Each is a function of the session, the
documents that are left, and the folder with the other tables; what it returns
is written as Parquet and read again as the next stage's documents, so a lost
executor never costs more than the current stage, and a row can be told from all
others by its place in the files.

Documents may lack an id or share it, and their table may have further columns of
any name: rows are removed one by one, and all columns of those that stay are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontaminate, exact_dedup, mixing, simhash, toxicity
from paddock.llm.shared import broadcast_up_to, numbered, stored
from paddock.sources.tables import read_table

MAX_BROADCAST_IDS = 1_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity chain rejects."""
    chain = toxicity.fit_chain(docs, read_table(spark, data_dir, "labels"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return toxicity.score_chain(docs.select(row, "text"), chain).where("NOT _toxicity.rejected").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, one without a doc_id only if all lack it."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    docs = numbered(docs.select(row), "numbered", from_files=True)
    found = simhash.near_duplicates(docs.select(F.col("_number").alias("doc_id"), "row.text"))
    found = found.select(F.col("doc_id").alias("_number"), F.col("component_id").alias("group"))
    members = stored(found.join(docs.select("_number", "row.doc_id"), "_number"), "near-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_number"))["_number"]
    groups = members.groupBy("group").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1").select("group", "kept")
    groups = broadcast_up_to(stored(groups, "near-kept"), MAX_BROADCAST_IDS)
    extra = stored(members.join(groups, "group").where("_number <> kept").select("_number"), "near-copies")
    return docs.join(broadcast_up_to(extra, MAX_BROADCAST_IDS), "_number", "left_anti").select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"), from_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix what is left to the target weights: one row per block of training text."""
    docs = numbered(docs.select("doc_id", "text", "source"), "numbered", from_files=True)
    return mixing.mixed_blocks(docs, mixing.plan_mix(docs, mixing.repeating_weights(3, 1, 2)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
