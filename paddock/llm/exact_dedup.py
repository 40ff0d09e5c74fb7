"""Exact de-duplication of texts that no group of copies can slow down.

Copies meet in three steps, and every step compares whole texts, never only
their digests:

1. each task combines the copies among its own rows;
2. the remaining rows of a digest are merged in several salted groups;
3. the salt winners of a digest are combined into the final group.

A text that makes up a third of the corpus thus reaches the second step as one
row per task and the third as one row per salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.shared import stored, unused_name
from paddock.sources.tables import read_table


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _combined(docs: DataFrame, digest: Callable[[Column], Column], salts: int) -> DataFrame:
    """One row per distinct text: _digest, _text, _best (the row with the largest doc_id) and _n (its copies)."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id"), F.col("text").isNull().alias(unused_name(docs, "_null")), *[F.col(f"`{c}`") for c in others])
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        digest(text).alias("_digest"), F.pmod(F.spark_partition_id(), F.lit(salts)).alias("_salt"), text.alias("_text"),
        row.alias("_best"), F.struct("doc_id", F.to_json(row).alias("tie")).alias("_order"),
    )
    salted = rows.groupBy("_digest", "_salt", "_text").agg(
        F.max_by("_best", "_order").alias("_best"), F.max("_order").alias("_order"), F.count("*").alias("_n"))
    # Dealt by digest alone, so that different texts under one digest are seen side by side.
    return salted.repartition("_digest").groupBy("_digest", "_text").agg(
        F.max_by("_best", "_order").alias("_best"), F.sum("_n").alias("_n"))


def distinct_documents(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """The documents without exact copies, with the columns they came with.

    Of equal texts the row with the largest doc_id stays (rows without a doc_id
    last; rows that share it are told apart by their other columns). NULL and
    empty texts are equal.
    """
    best = _combined(docs, digest, salts)
    value = {c: F.col("_best").getField(c) for c in docs.columns if c != "text"}
    value["text"] = F.when(~F.col("_best").getField(unused_name(docs, "_null")), F.col("_text"))
    return best.select(*[value[c].alias(c) for c in docs.columns])


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """The group of every document: doc_id, keep_id, group_size, kept and text_digest, one row per input row.

    keep_id is the largest doc_id among equal texts (NULL if none has one) and
    kept marks the one row that stays. NULL counts as the empty text. Rows that
    repeat both doc_id and text are copies like any other: one is kept.
    """
    docs = docs.select("doc_id", "text")
    groups = _combined(docs, digest, salts).withColumn(
        "_texts", F.count("*").over(Window.partitionBy("_digest")))
    # The text itself is only needed again where one digest stands for several texts.
    groups = stored(groups.where("_n > 1").select(
        "_digest", F.when(F.col("_texts") > 1, F.col("_text")).alias("_text"), F.col("_best.doc_id").alias("keep_id"),
        F.col("_n").alias("group_size")), "copies")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), digest(text).alias("text_digest"))
    collided = not groups.where(F.col("_text").isNotNull()).isEmpty()
    # Rows that repeat both doc_id and text are numbered before the join, so that no task gets a whole group of copies.
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_digest", *["text"] * collided).orderBy(F.lit(0)))
    rows = rows.select("doc_id", "text_digest", *["text"] * collided, turn.alias("_turn"))
    same = rows["text_digest"] == groups["_digest"]
    if collided:
        same = same & (groups["_text"].isNull() | (groups["_text"] == rows["text"]))
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, same, "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & (F.col("_turn") == 1)).alias("kept"), "text_digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another word for word, and which one of each group stays."""
    return exact_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("text_digest", "text_sha256")
