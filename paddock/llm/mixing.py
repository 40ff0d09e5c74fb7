"""Mixing sources to target weights.

Each source's words are packed, in a fixed document order, into blocks of equal
length. A training run consists of output shards with a fixed number of slots.
For every shard the number of slots per source is drawn at random by the target
weights (a multinomial draw); at the end, surplus slots of one source go to
sources that fell short, so that each meets its target. The slots of a source
are numbered and a pseudorandom permutation of its block numbers says which
block each slot takes; a source that is used more than once gets a new
permutation each time round. Slots and blocks are then joined by block number.

All draws come from hashes of shard, slot and seed, so a repeated run gives the
same mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.shared import broadcast_up_to, stored, words
from paddock.sources.tables import read_table

# Groups within a source whose running word counts are built side by side.
STRIPES = 1024
PERMUTATION_ROUNDS = 16
MAX_BROADCAST_SOURCES = 10_000
MAX_BROADCAST_PLACES = 500_000


@dataclass(frozen=True)
class Source:
    """One source of the mix; there are as many as the mix has names, so they fit the driver."""

    number: int
    size: int
    target: float
    block_words: int

    @property
    def full_blocks(self) -> int:
        return self.size // self.block_words

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def last_round(self) -> int:
        """Words to take after the whole rounds through the source."""
        return round(self.target) % self.size if self.size else 0

    @property
    def slots(self) -> int:
        rounds = round(self.target) // self.size if self.size else 0
        return rounds * self.blocks + -(-self.last_round // self.block_words)


def repeating_weights(*weights: float) -> Column:
    """Weights given in turn to the sources in code point order (column source_no counts them from 0)."""
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))))


def source_targets(sizes: DataFrame, weight: Column, share: float, max_repeats: int) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has source and size. All targets add up to ``share`` times all
    words, in proportion to ``weight``, but no source gives more than
    ``max_repeats`` times its size: the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    found = totals.withColumn("source_no", F.row_number().over(order) - 1)
    found = found.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(max_repeats))})
    # Sources fill up in the order of most / weight. With the first k full, the rest share what is left evenly by
    # weight; the right level is the highest of these.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) * F.lit(float(share)) - F.col("full")) / F.col("open_weight")
    found = found.withColumns({"full": full, "open_weight": open_weight}).withColumn("level", F.max(level).over(everyone))
    target = F.least("most", F.greatest(F.lit(0.0), F.col("weight") * F.col("level")))
    return found.select("source_no", "source", "source_size", target.alias("target"))


def _placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source_no and start, the number of the document's first word within its source."""
    rows = sizes.join(sources.select("source_no", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select("_number", "doc_id", "size", "source_no", F.pmod(F.xxhash64("doc_id"), F.lit(STRIPES)).alias("stripe"))
    before = Window.partitionBy("source_no").orderBy("stripe").rowsBetween(Window.unboundedPreceding, -1)
    stripes = rows.groupBy("source_no", "stripe").agg(F.sum("size").alias("words")).select(
        "source_no", "stripe", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "stripe").orderBy("doc_id", "size", "_number").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return rows.join(stripes, ["source_no", "stripe"]).select(
        "_number", "doc_id", "source_no", "size", (F.col("start") + F.col("offset")).cast("long").alias("start"))


def _permuted(number: Column, size: Column, *salt: Column) -> Column:
    """A pseudorandom permutation of 0..size-1 applied to ``number``.

    Each round pairs every number with its mirror image around a random point
    and swaps some of the pairs, so it works for any size without retries.
    """

    def swap(x: Column, turn: Column) -> Column:
        mirrored = F.pmod(F.pmod(F.xxhash64(*salt, turn), size) - x, size)
        return F.when(F.pmod(F.xxhash64(*salt, turn, F.greatest(x, mirrored)), F.lit(2)) == 0, x).otherwise(mirrored)

    return F.aggregate(F.array(*[F.lit(i) for i in range(PERMUTATION_ROUNDS)]), number, swap)


def _pick(value: Column, bounds: list[tuple[float, int]]) -> Column:
    """The number paired with the first bound above ``value``."""
    kind = "array<struct<upto:double,no:int>>"
    table = F.array(*[F.struct(F.lit(float(b)), F.lit(n)) for b, n in bounds]).cast(kind)
    return F.filter(table, lambda s: s["upto"] > value)[0]["no"]


def _running(values: list[float]) -> list[float]:
    return list(accumulate(values, initial=0))


def draw_slots(spark: SparkSession, sources: list[Source], slots_per_shard: int = 4096, seed: int = 7) -> DataFrame:
    """The slots of all shards: shard, slot, source_no, block and n_words (how many of the block's words to use)."""
    active = [s for s in sources if s.slots]
    total = sum(s.slots for s in active)
    schema = "shard long, slot long, source_no int, block long, n_words long"
    if not total:
        return spark.createDataFrame([], schema)
    ids = spark.range(total).select(
        F.floor(F.col("id") / slots_per_shard).alias("shard"), F.pmod("id", F.lit(slots_per_shard)).alias("slot"))
    # The multinomial draw: a uniform number per slot falls into the share of one source.
    steps = 1 << 52
    shares = _running([s.slots / total for s in active])[1:]
    shares[-1] = 2.0
    uniform = F.pmod(F.xxhash64(F.lit(seed), "shard", "slot"), F.lit(steps)) / F.lit(float(steps))
    drawn = stored(ids.select("shard", "slot", _pick(uniform, list(zip(shares, [s.number for s in active], strict=True))).alias("source_no")), "draw")
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = drawn.groupBy("source_no", "shard").agg(F.count("*").alias("n"))
    got = {r[0]: r[1] for r in counts.groupBy("source_no").agg(F.sum("n")).collect()}
    counts = counts.select("source_no", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy("source_no", "shard").orderBy("slot")) - 1
    rows = drawn.withColumn("turn", turn).join(counts, ["source_no", "shard"]).withColumn("turn", F.col("turn") + F.col("before"))
    # Surplus slots are numbered through and handed to the sources that fell short, in order.
    surplus = _running([max(0, got.get(s.number, 0) - s.slots) for s in active])
    short = _running([max(0, s.slots - got.get(s.number, 0)) for s in active])

    def known(values: list[float]) -> Column:
        by_number = dict(zip([s.number for s in active], values, strict=False))
        return F.get(F.array(*[F.lit(int(by_number.get(i, 0))).cast("long") for i in range(max(by_number) + 1)]), F.col("source_no"))

    spare = F.when(F.col("turn") >= known([s.slots for s in active]), F.col("turn") - known([s.slots for s in active]) + known(surplus[:-1]))
    rows = rows.withColumn("spare", spare)
    moved = _pick(F.col("spare"), [(b, s.number) for b, s in zip(short[1:], active, strict=True)])
    rows = rows.withColumn("source_no", F.when(F.col("spare").isNull(), F.col("source_no")).otherwise(moved))
    refill = F.col("spare") - known(short[:-1]) + known([got.get(s.number, 0) for s in active])
    rows = rows.withColumn("turn", F.coalesce(refill, "turn"))
    blocks, full = known([s.blocks for s in active]), known([s.full_blocks for s in active])
    rows = rows.withColumns({"round": F.floor(F.col("turn") / blocks), "place": F.pmod("turn", blocks), "full": full})
    # A source's last, shorter block always comes last in its round.
    block = F.when(F.col("place") < F.col("full"), _permuted(F.col("place"), F.col("full"), F.lit(seed), F.col("source_no"), F.col("round")))
    cut = known([s.last_round % s.block_words for s in active])
    last = (F.col("turn") == known([s.slots for s in active]) - 1) & (cut > 0)
    return rows.select("shard", "slot", "source_no", F.coalesce(block, "place").alias("block"),
                       F.when(last, cut).otherwise(F.lit(active[0].block_words)).cast("long").alias("n_words"))


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """The documents cut at block bounds: doc_id, source_no, size, start, block, from and to (word places in the block)."""
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)
    rows = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last)))
    edge = F.col("block") * block_words
    return rows.withColumns({"from": F.greatest(F.col("start") - edge, F.lit(0)), "to": F.least(end - edge, F.lit(block_words))})


@dataclass
class Mix:
    """A planned mix: sources (source_no, source, source_size, target), placed (_number, doc_id, source_no, size, start) and slots."""

    sources: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int


def plan_mix(docs: DataFrame, weight: Column, share: float = 1.5, max_repeats: int = 2, block_words: int = 256) -> Mix:
    """Decide which words of which documents each output slot takes.

    A document's size is its number of words between white space; NULL and blank
    texts have none and are never taken. Documents without a source form a
    source of their own. See :func:`source_targets` for weight, share and
    max_repeats. For :func:`mixed_blocks`, ``docs`` must be :func:`~paddock.llm.shared.numbered`.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    number = F.col("_number") if "_number" in docs.columns else F.monotonically_increasing_id()
    sizes = stored(docs.select(number.alias("_number"), "doc_id", "source", size.alias("size")), "sizes")
    sources = stored(source_targets(sizes, weight, share, max_repeats), "sources")
    recipe = [Source(r["source_no"], r["source_size"], r["target"], block_words) for r in sources.orderBy("source_no").collect()]
    placed = stored(_placed(sizes, broadcast_up_to(sources, MAX_BROADCAST_SOURCES)), "placed")
    slots = stored(draw_slots(docs.sparkSession, recipe), "slots")
    return Mix(sources, placed, slots, block_words)


def words_taken(mix: Mix) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken; one row per input row."""
    used = _pieces(mix.placed, mix.block_words).join(mix.slots, ["source_no", "block"])
    part = F.greatest(F.lit(0), F.least("to", "n_words") - F.col("from"))
    key = ["source_no", "start", "size", "doc_id"]
    taken = used.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.sum(part).alias("taken"))
    same = [F.col(c) == F.col(f"_{c}") for c in key[:3]] + [F.col("doc_id").eqNullSafe(F.col("_doc_id"))]
    rows = mix.placed.join(taken, same, "left").select(
        "doc_id", "source_no", "size", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    sources = broadcast_up_to(mix.sources, MAX_BROADCAST_SOURCES)
    return rows.join(sources, "source_no").select("doc_id", "size", "source_size", "target", "taken")


def mixed_blocks(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself: shard, slot, source, doc_ids (the documents in the block, in order) and text, one row per slot.

    Words are joined by one space. ``docs`` must be the :func:`~paddock.llm.shared.numbered`
    documents that were planned: a text finds its place by its number.
    """
    # Blocks are packed first, so a text is shuffled once however often it is used.
    text = docs.select("_number", "source", words(F.col("text")).alias("_words"))
    # Where places are few enough to send to every task, only the packed pieces are shuffled.
    places = broadcast_up_to(mix.placed, MAX_BROADCAST_PLACES)
    rows = text.join(places, "_number")
    cut = F.slice("_words", (F.col("block") * mix.block_words + F.col("from") - F.col("start") + 1).cast("int"), (F.col("to") - F.col("from")).cast("int"))
    pieces = _pieces(rows, mix.block_words).select("source_no", "source", "block", F.struct("from", "doc_id", F.array_join(cut, " ").alias("text")).alias("piece"))
    packed = pieces.groupBy("source_no", "source", "block").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    taken = packed.join(mix.slots, ["source_no", "block"])
    used = F.filter("pieces", lambda p: p["from"] < F.col("n_words"))
    text = F.array_join("pieces.text", " ")
    # Only a source's last slot uses less than a whole block.
    text = F.when(F.col("n_words") < mix.block_words, F.call_function("substring_index", text, F.lit(" "), F.col("n_words").cast("int"))).otherwise(text)
    return taken.select("shard", "slot", "source", F.transform(used, lambda p: p["doc_id"]).alias("doc_ids"), text.alias("text"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their size, sources weighted 3, 1, 2 in turn and used twice at most."""
    return words_taken(plan_mix(read_table(spark, data_dir, "documents"), repeating_weights(3, 1, 2)))
