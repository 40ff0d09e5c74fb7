"""Finding benchmark passages in training documents.

The benchmark's word windows form a small hash table that is sent to every
task. Each document is read once: a hash of a few words at every position is
looked up in the table, and a hit counts only if all words of the window are
equal. Only hits are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import broadcast_up_to, lower_ascii, numbered, stored, unused_name
from paddock.sources.tables import read_table

# What separates words once A-Z are lower-cased: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_WINDOWS = 500_000


def normal_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and any other characters; NULL has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _key(tokens: str, position: Column, size: int) -> Column:
    """A hash of up to four words spread over the window of ``size`` words at ``position`` (NULL past the end)."""
    picked = sorted({0, size // 3, 2 * size // 3, size - 1})
    return F.when(position + size <= F.size(tokens), F.xxhash64(*[F.get(tokens, position + i) for i in picked]))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the benchmark: n_words, key, window (its words), items (sorted item ids as text)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    windows = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.expr(f"slice(words, start + 1, {int(size)})").alias("window"))
    found = windows.groupBy("window").agg(F.sort_array(F.collect_set(F.coalesce("item", F.lit("")))).alias("items"))
    n = F.size("window")
    keys = [F.when(n == k, _key("window", F.lit(0), k)) for k in range(1, size + 1)]
    return found.select(n.alias("n_words"), F.coalesce(*keys).alias("key"), "window", "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Where each document repeats the benchmark, one row per input row.

    Columns: doc_id, n_words, n_hit (words inside any benchmark window), spans
    (merged ranges of hit words: start, end exclusive) and items (sorted ids, as
    text, of the benchmark items found; an item without an id is ''). A window
    is ``size`` consecutive words of an item, or the whole item if it is
    shorter. NULL and wordless texts have no words and no hits; wordless items
    match nothing.
    """
    windows = stored(benchmark_windows(benchmark, size), "windows")
    sizes = sorted(r[0] for r in windows.select("n_words").distinct().collect()) or [size]
    windows = broadcast_up_to(windows, MAX_BROADCAST_WINDOWS)
    # One more position after the last word always passes, so documents without hits stay.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), normal_words(F.col("text")).alias("words"))
    at = rows.select("doc_id", "row", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
    if len(sizes) == 1:
        at = at.withColumns({"n": F.lit(sizes[0]), "k": _key("words", F.col("at"), sizes[0])})
    else:
        keys = F.array(*[F.struct(F.lit(n).alias("n"), _key("words", F.col("at"), n).alias("k")) for n in sizes])
        at = at.select("doc_id", "row", "words", "at", F.inline(keys))
    same = (F.col("k") == F.col("key")) & (F.col("n") == F.col("n_words")) & (
        F.slice("words", F.col("at") + 1, F.col("n")) == F.col("window"))
    last = (F.col("at") == F.size("words")) & (F.col("n") == sizes[0])
    hits = at.join(windows, same, "left").where(F.col("key").isNotNull() | last)
    span = F.when(F.col("key").isNotNull(), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end")))
    found = hits.select("doc_id", "row", "at", span.alias("span"), "items").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("at").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("hits"), F.collect_set("items").alias("items"))
    merged = F.expr("""
        aggregate(hits, cast(array() as array<struct<start:int,end:int>>), (done, x) -> CASE
            WHEN size(done) > 0 AND x.start <= element_at(done, -1).end
            THEN concat(slice(done, 1, size(done) - 1),
                        array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end))))
            ELSE concat(done, array(x)) END)""")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("spans", merged).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, from_files: bool = False) -> DataFrame:
    """The documents that hold no benchmark window, unchanged. Each row counts by itself, whatever its doc_id.

    For ``from_files`` see :func:`~paddock.llm.shared.numbered`.
    """
    own = unused_name(docs, "_own_number")
    docs = numbered(docs.withColumnRenamed("_number", own), "numbered", from_files)
    found = benchmark_hits(docs.select(F.col("_number").alias("doc_id"), "text"), benchmark, size)
    found = stored(found.where("n_hit > 0").select(F.col("doc_id").alias("_number")), "contaminated")
    return docs.join(broadcast_up_to(found, MAX_BROADCAST_WINDOWS), "_number", "left_anti").drop("_number").withColumnRenamed(own, "_number")


def document_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
