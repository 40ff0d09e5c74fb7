"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts that share
most shingles differ in few bits. To find all fingerprints within ``distance``
bits without comparing all pairs, the 64 bits are split into ``distance + 2``
blocks. Close fingerprints differ in at most ``distance`` of them, so they agree
on at least two whole blocks: fingerprints are joined on every pair of blocks
and the candidates' differing bits are counted.

Where very many fingerprints agree on the same blocks, comparing each with each
would grow with the square of their number. Those crowded blocks are linked
through shared midpoints instead: two fingerprints are within ``distance`` bits
exactly when some value lies within half of it from both. That finds the same
components with a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.shared import in_few_tasks, stored
from paddock.sources.tables import read_table

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text; NULL and blank texts have 0.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer
    words than a shingle is one shingle. A bit is set if more than half of the
    shingles' XXH64 hashes (seed 42) have it set.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    size = min(shingle, len(tokens))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*[tokens[i:] for i in range(size)], strict=False))),
        dtype=">u8", count=len(tokens) - size + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = hashes[start:start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (signed long) of every document."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.int64, count=len(texts)))

    return docs.select("doc_id", hashed("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(distance: int) -> list[int]:
    """Bit masks of every pair of blocks out of distance + 2."""
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _midpoint_links(marks: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits, each between two that are."""
    reach, near = (distance + 1) // 2, distance // 2
    flips = [(_signed(sum(1 << b for b in bits)), n <= near) for n in range(reach + 1) for bits in combinations(range(BITS), n)]
    flip = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(c).alias("near")) for m, c in flips]))
    around = marks.select("fp", flip.alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip.mask")).alias("middle"), "flip.near")
    hubs = around.where("near").groupBy("middle").agg(F.min("fp").alias("hub"))
    return around.join(hubs, "middle").where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))


def close_fingerprints(marks: DataFrame, distance: int = 2, crowd: int = 50) -> DataFrame:
    """Links a, b between distinct fingerprints (column fp) of at most ``distance`` differing bits.

    Every close pair is linked directly or, if both lie in a block shared by
    more than ``crowd`` fingerprints, through a chain of close ones.
    """
    key = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in _block_masks(distance)]))
    keyed = marks.select("fp", key.alias("blocks", "value"))
    shared = keyed.groupBy("blocks", "value").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(shared, ["blocks", "value"]), "blocks")
    met = in_few_tasks(met, met.count())
    few = met.where(F.col("n") <= crowd)
    a, b = few.select("blocks", "value", F.col("fp").alias("a")), few.select("blocks", "value", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    pairs = a.join(b, ["blocks", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b")
    crowded = met.where(F.col("n") > crowd).select("fp").distinct()
    return pairs.unionByName(_midpoint_links(crowded, distance)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint and component_id.

    component_id is the smallest doc_id reachable over links of at most
    ``distance`` differing bits, the document itself included. Documents without
    words all have fingerprint 0 and are linked like any other. Rows without a
    doc_id belong to their group but never name it.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    marked = in_few_tasks(marked, marked.count())
    first = stored(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")), "distinct")
    first = in_few_tasks(first, first.count())
    links = close_fingerprints(first.select("fp"), distance)
    found = connected_components(links)
    grouped = first.join(found, first["fp"] == found["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(least, "component").select("fp", "component_id")
    return marked.join(names, marked["fingerprint"] == names["fp"]).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
