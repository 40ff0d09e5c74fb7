"""Scoring texts with a probabilistic suffix tree.

The model predicts a text symbol by symbol (UTF-8 bytes of its lower-cased words
with one space between them, then an end mark) from contexts of varying length.
A longer context is kept only if it is frequent enough and if what follows it
differs clearly from what follows its shorter form. Each kept context's
distribution is smoothed towards that of the shorter one, the more so the more
different symbols follow it, and every symbol is scored by the longest kept
context that precedes it.

Counts come from all training texts, and a context needs ``min_count``
occurrences however large the corpus is, so the tree grows with the corpus.

A gram is a symbol with the symbols before it, the nearest first: ``depth`` bytes
of context, then the symbol. Tasks count the grams of their texts and exchange
them as sorted, packed tables. Grams whose context ends in the same three symbols
meet in one task, which grows that branch of the tree on its own. To score texts,
the tree is cut into parts of bounded size; each part goes to all tasks and scores
the symbols that belong to its branches, so no symbol ever becomes a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import numbered, stored
from paddock.sources.tables import read_table

END = 10  # the end mark: a line feed, which no word contains
BYTES = 256
# Symbols that a task works on at a time; each takes about 120 bytes meanwhile.
CHUNK = 1 << 20
# Symbols at the end of a context that decide where its branch grows.
TRUNK = 3
# Different grams that a task counts before it passes them on.
MAX_GRAMS = 1 << 22
# Text bytes for which one more branch is worth a task.
BYTES_PER_BRANCH = 1 << 25
# Most context-symbol pairs of a part of the tree; each takes 12 bytes in a task, about half of that on the way there.
PART_CELLS = 10_000_000


@dataclass(frozen=True)
class TreeSettings:
    #: Contexts of up to 7 symbols are compared as numbers, longer ones as strings, which takes longer.
    depth: int = 7
    min_count: int = 4
    #: Evidence, in nats, that a context's next symbols differ from those of its shorter form.
    min_divergence: float = 3.0
    #: Weight of the shorter context's distribution, in observations for each different symbol that follows.
    smoothing: float = 8.0


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _streams(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Texts joined to arrays of bytes, each text followed by the end mark, with the number of texts in each."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        parts.append(b" ".join(tokens(text)))
        size += len(parts[-1]) + 1
        if size >= CHUNK:
            yield len(parts), np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
            parts, size = [], 0
    if parts:
        yield len(parts), np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as one array that sorts and compares like them."""
    width = rows.shape[1]
    rows = np.ascontiguousarray(rows)
    return rows.view(">u8").ravel().astype(np.uint64) if width == 8 else rows.view(f"S{width}").ravel()


def _as_bytes(grams: np.ndarray, width: int) -> np.ndarray:
    """The opposite of :func:`_sortable`."""
    return (grams.astype(">u8") if width == 8 else np.ascontiguousarray(grams)).view(np.uint8).reshape(-1, width)


def _cut(grams: np.ndarray, width: int, length: int, symbol: bool = True) -> np.ndarray:
    """Shorten the contexts of grams to ``length`` symbols; without ``symbol``, leave only the context."""
    if width == 8:
        kept = ((1 << 8 * length) - 1) << 8 * (8 - length) | (255 if symbol else 0)
        return grams & np.uint64(kept)
    rows = _as_bytes(grams, width).copy()
    rows[:, length:width - 1] = 0
    if not symbol:
        rows[:, -1] = 0
    return _sortable(rows)


def _grams(stream: np.ndarray, depth: int) -> np.ndarray:
    """The gram of each symbol. Contexts reach back to the previous end mark at most; zeros follow."""
    padded = np.concatenate([np.full(depth, END, np.uint8), np.maximum(stream, 1)])
    found = np.zeros((len(stream), depth + 1), dtype=np.uint8)
    found[:, depth] = padded[depth:]
    known = np.ones(len(stream), dtype=bool)
    for back in range(1, depth + 1):
        symbols = padded[depth - back:depth - back + len(stream)]
        found[:, back - 1] = np.where(known, symbols, 0)
        known &= symbols != END
    return _sortable(found)


def _stream_grams(stream: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    for start in range(0, len(stream), CHUNK):
        lead = stream[max(0, start - depth):start]
        yield _grams(np.concatenate([lead, stream[start:start + CHUNK]]), depth)[len(lead):]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal grams; the grams come back sorted."""
    grams, n = (np.concatenate(values) for values in zip(*parts, strict=True))
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, np.int64)
    return grams[starts], np.add.reduceat(n, starts) if len(starts) else n


def _mixed(rows: np.ndarray, many: int) -> np.ndarray:
    """Deal rows of bytes to ``many`` numbers evenly."""
    found = np.zeros(len(rows), dtype=np.uint64)
    for column in rows.T:
        found = (found ^ column) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return (found % np.uint64(many)).astype(np.int64)


PACKED = pa.schema([("branch", pa.int64()), ("size", pa.int64()), ("grams", pa.binary())])
PACKED_COLUMNS = "branch long, size long, grams binary"


def _packed(grams: np.ndarray, n: np.ndarray, width: int, columns: int, many: int) -> Iterator[pa.RecordBatch]:
    """Sorted grams and counts, dealt by their first ``columns`` bytes and packed column by column."""
    if not len(grams):
        return
    rows = _as_bytes(grams, width)
    branch = _mixed(rows[:, :columns], many)
    order = np.argsort(branch, kind="stable")
    found = []
    for part in np.split(order, np.flatnonzero(np.diff(branch[order])) + 1):
        planes = [rows[part].T.tobytes(), n[part].astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()]
        found.append({"branch": int(branch[part[0]]), "size": len(part), "grams": pa.compress(b"".join(planes), "zstd", asbytes=True)})
    yield pa.RecordBatch.from_pylist(found, schema=PACKED)


def _unpacked(size: int, packed: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, size * (width + 8), "zstd", asbytes=True), dtype=np.uint8).reshape(width + 8, size)
    return _sortable(planes[:width].T), np.ascontiguousarray(planes[width:].T).view("<i8").ravel()


def _branches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The merged counts of each branch. Rows come sorted by branch."""
    now, parts, waiting = None, [], 0
    for batch in batches:
        for branch, size, packed in zip(*(batch.column(c).to_pylist() for c in ("branch", "size", "grams")), strict=True):
            if parts and branch != now:
                yield now, *_merged(parts)
                parts, waiting = [], 0
            now = branch
            parts.append(_unpacked(size, packed, width))
            waiting += size
            if waiting > MAX_GRAMS:
                parts, waiting = [_merged(parts)], 0
    if parts:
        yield now, *_merged(parts)


def gram_counts(texts: DataFrame, depth: int, branches: int) -> DataFrame:
    """How often each gram occurs, packed by branch: a table that :func:`_branches` reads."""
    width = depth + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for _, stream in _streams(batch.column("text").to_pylist()):
                for grams in _stream_grams(stream, depth):
                    parts.append(np.unique(grams, return_counts=True))
                    waiting += len(parts[-1][0])
                    if waiting > MAX_GRAMS:
                        parts = [_merged(parts)]
                        waiting = len(parts[0][0])
                    if waiting > MAX_GRAMS // 2 and len(parts) == 1:
                        yield from _packed(*parts[0], width, width, branches)
                        parts, waiting = [], 0
        if parts:
            yield from _packed(*_merged(parts), width, width, branches)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, n in _branches(batches, width):
            yield from _packed(grams, n, width, TRUNK, branches)

    # Equal grams meet first, dealt evenly; only then do branches gather, which differ in size.
    found = texts.select("text").mapInArrow(counted, PACKED_COLUMNS)
    found = found.repartition(branches, "branch").sortWithinPartitions("branch").mapInArrow(merged, PACKED_COLUMNS)
    return stored(found, "grams")


@dataclass
class Level:
    """Contexts of one length with what follows them; a context's grams lie together."""

    length: int
    contexts: np.ndarray
    rest: np.ndarray  # log10 of what is left for symbols that never followed, as a factor on the shorter context's probability
    grams: np.ndarray
    p: np.ndarray


def _looked_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are among sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def grow(grams: np.ndarray, n: np.ndarray, lengths: range, before: Level | None, settings: TreeSettings) -> tuple[list[Level], Level | None]:
    """Grow the tree from ``before``, the level above the first of ``lengths``.

    Returns the kept contexts of each length and the last level with all frequent contexts, kept or not.
    """
    width = settings.depth + 1
    cells = {}
    for length in reversed(lengths):
        grams, n = _merged([(_cut(grams, width, length), n)])
        cells[length] = grams, n
    kept_levels = []
    for length in lengths:
        grams, n = cells[length]
        if length:
            full = _as_bytes(grams, width)[:, length - 1] > 0
            grams, n = grams[full], n[full]
        if not len(grams):
            break
        contexts = _cut(grams, width, length, symbol=False)
        starts = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(grams)]]))
        total = np.add.reduceat(n, starts)
        if length:
            frequent = total >= settings.min_count
            keep = np.repeat(frequent, sizes)
            grams, n, contexts, sizes, total = grams[keep], n[keep], contexts[starts][frequent], sizes[frequent], total[frequent]
            if not len(grams):
                break
            starts = np.cumsum(sizes) - sizes
            shorter = before.p[_looked_up(before.grams, _cut(grams, width, length - 1))[0]]
            each = np.repeat(total, sizes)
            kept = np.add.reduceat(n * np.log(n / each / shorter), starts) >= settings.min_divergence
            lent = settings.smoothing * sizes
            mixed = (n + np.repeat(lent, sizes) * shorter) / np.repeat(total + lent, sizes)
            p, rest = np.where(np.repeat(kept, sizes), mixed, shorter), lent / (total + lent)
        else:
            contexts, kept = contexts[starts], np.ones(1, dtype=bool)
            p, rest = (n + 1) / (total[0] + BYTES), 1 / (total + BYTES)
        before = Level(length, contexts, rest, grams, p)
        cell = np.repeat(kept, sizes)
        kept_levels.append(Level(length, contexts[kept], rest[kept], grams[cell], p[cell]))
    return kept_levels, before if before and before.length == lengths[-1] else None


TREE = "branch long, length int, n_contexts long, n_cells long, packed binary"
ARROW_TREE = pa.schema([("branch", pa.int64()), ("length", pa.int32()), ("n_contexts", pa.int64()), ("n_cells", pa.int64()), ("packed", pa.binary())])


def _tree_rows(branch: int, levels: list[Level], width: int) -> list[dict]:
    """Levels as rows of a table: keys and log10 probabilities (as floats), packed column by column."""

    def planes(keys: np.ndarray, values: np.ndarray) -> bytes:
        return np.hstack([_as_bytes(keys, width), np.log10(values).astype("<f4").view(np.uint8).reshape(-1, 4)]).T.tobytes()

    return [{"branch": branch, "length": x.length, "n_contexts": len(x.contexts), "n_cells": len(x.grams),
             "packed": pa.compress(planes(x.contexts, x.rest) + planes(x.grams, x.p), "zstd", asbytes=True)} for x in levels if len(x.contexts)]


def branch_count(texts: DataFrame) -> int:
    """How many branches to grow, in tasks of their own, from ``texts``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, size // BYTES_PER_BRANCH)


def fit_tree(texts: DataFrame, branches: int, settings: TreeSettings) -> DataFrame:
    """Learn the tree from every row of ``texts`` (column text).

    Returns the kept contexts by branch and length, packed as arrays; the top of the tree, with contexts shorter than
    three symbols, is branch -1. No texts give no rows.
    """
    width, top_lengths = settings.depth + 1, range(min(TRUNK, settings.depth + 1))
    grams = gram_counts(texts, settings.depth, branches)

    def shortest(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for _, found, n in _branches(batches, width):
            found, n = _merged([(_cut(found, width, top_lengths[-1]), n)])
            yield pa.RecordBatch.from_pydict({"gram": [r.tobytes() for r in _as_bytes(found, width)], "n": n})

    # Two symbols and the next: at most 2^24 rows, a few thousand in practice.
    rows = grams.mapInArrow(shortest, "gram binary, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return texts.sparkSession.createDataFrame([], TREE)
    found = _sortable(np.frombuffer(b"".join(map(bytes, rows["gram"])), dtype=np.uint8).reshape(-1, width))
    top, last = grow(*_merged([(found, rows["n"].to_numpy())]), top_lengths, None, settings)
    tree = texts.sparkSession.createDataFrame(pa.Table.from_pylist(_tree_rows(-1, top, width), schema=ARROW_TREE))
    if last is None or settings.depth < TRUNK:
        return stored(tree, "tree")
    given = texts.sparkSession.sparkContext.broadcast(last)

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch, found, n in _branches(batches, width):
            levels, _ = grow(found, n, range(TRUNK, width), given.value, settings)
            yield pa.RecordBatch.from_pylist(_tree_rows(branch, levels, width), schema=ARROW_TREE)

    rows = grams.repartition(branches, "branch").sortWithinPartitions("branch").mapInArrow(grown, TREE)
    return stored(tree.unionByName(rows), "tree")


def _read_row(row: Row, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Contexts with what is left for other symbols, and grams with their probabilities."""
    both, found, start = width + 4, [], 0
    planes = np.frombuffer(pa.decompress(row["packed"], both * (row["n_contexts"] + row["n_cells"]), "zstd", asbytes=True), np.uint8)
    for size in (row["n_contexts"], row["n_cells"]):
        part = planes[start:start + both * size].reshape(both, size)
        start += both * size
        found.append((_sortable(part[:width].T), np.ascontiguousarray(part[width:].T).view("<f4").ravel()))
    return found


def read_levels(rows: list[Row], depth: int) -> list[Level]:
    """Rows of a tree as one level for each length; p and rest are log10 values."""
    levels = []
    for length in range(depth + 1):
        own = [_read_row(r, depth + 1) for r in rows if r["length"] == length]
        arrays = []
        for _ in ("contexts", "grams"):
            read = [r.pop(0) for r in own]
            keys = np.concatenate([_sortable(np.zeros((0, depth + 1), np.uint8)), *(r[0] for r in read)])
            values = np.concatenate([np.zeros(0, "<f4"), *(r[1] for r in read)])
            del read  # before sorting, which needs as much again
            order = np.argsort(keys, kind="stable")
            arrays += [keys[order], values[order]]
        levels.append(Level(length, *arrays))
    return levels


def score_grams(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """log10 probability of each gram's symbol after its context. ``grams`` should be sorted, which makes this fast."""
    width = len(levels)
    found, left = np.zeros(len(grams)), np.arange(len(grams))
    for level in reversed(levels):
        if not len(left) or not len(level.contexts):
            continue
        at, known = _looked_up(level.contexts, _cut(grams[left], width, level.length, symbol=False))
        cell, seen = _looked_up(level.grams, _cut(grams[left], width, level.length))
        seen &= known
        found[left] += np.where(seen, level.p[cell], np.where(known, level.rest[at], 0))
        left = left[~seen]
    return found


@dataclass
class Part:
    """A part of the tree, still packed: its rows, and which branches it scores (None: all)."""

    rows: list[Row]
    depth: int
    own: np.ndarray | None

    @cached_property
    def levels(self) -> list[Level]:
        """The part unpacked; its packed rows are let go."""
        rows, self.rows = self.rows, []
        return read_levels(rows, self.depth)


def tree_parts(tree: DataFrame, branches: int, settings: TreeSettings) -> Iterator[Part]:
    """Cut the tree into parts of at most PART_CELLS cells (or one branch), each with the top of the tree."""
    groups, room = [[]], PART_CELLS
    for branch, cells in sorted(tree.where("branch >= 0").groupBy("branch").agg(F.sum("n_cells")).collect()):
        if cells > room and groups[-1]:
            groups.append([])
            room = PART_CELLS
        groups[-1].append(branch)
        room -= cells
    # The first part also scores branches without contexts of their own.
    owner = np.zeros(branches, dtype=np.int64)
    for number, group in enumerate(groups):
        owner[group] = number
    for number, group in enumerate(groups):
        yield Part(tree.where(F.col("branch").isin([-1, *group])).collect(), settings.depth, owner == number if len(groups) > 1 else None)


def part_scores(part: Part, texts: Iterable[str | None]) -> np.ndarray:
    """log10 probability of each text, its end included, as far as the part scores it."""
    width, found = len(part.levels), []
    for _, stream in _streams(texts):
        scores = np.zeros(len(stream))
        start = 0
        for grams in _stream_grams(stream, width - 1):
            own = slice(None) if part.own is None else part.own[_mixed(_as_bytes(grams, width)[:, :TRUNK], len(part.own))]
            distinct, at = np.unique(grams[own], return_inverse=True)
            scores[start:start + len(grams)][own] = score_grams(part.levels, distinct)[at]
            start += len(grams)
        ends = np.flatnonzero(stream == END)
        found.append(np.add.reduceat(scores, np.concatenate([[0], ends[:-1] + 1])))
    return np.concatenate(found) if found else np.zeros(0)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs: word (UTF-8 bytes), n."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                seen.update(tokens(text))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def more_scores(texts: DataFrame, part: Broadcast) -> DataFrame:
    """What one more part of the tree adds to the score of each text: row, score."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "score": part_scores(part.value, batch["text"])})

    found = stored(texts.select("row", "text").mapInPandas(scored, "row long, score double"), "scores")
    part.destroy()
    return found


def score_texts(docs: DataFrame, held_out: Column, settings: TreeSettings | None = None, common_words: int = 100_000, from_files: bool = False) -> DataFrame:
    """Score all texts with a tree and a single-word baseline learned from those not held out.

    Returns one row per input row: doc_id, held_out, n_tokens (words and the
    end), n_known (tokens that occur in training), train_tokens, base_score (sum
    of log10((c + 1) / (N + V + 1)) over tokens) and score (the tree's log10
    probability of the text). NULL is an empty text: just an end.

    The texts are read once more for each further part of a tree that is too large to be sent whole. For ``from_files``
    see :func:`~paddock.llm.shared.numbered`.
    """
    kind = docs.schema["doc_id"].dataType
    # As text, ids stay exact beside missing ones.
    docs = docs.select(F.col("doc_id").cast("string"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    settings = settings or TreeSettings()
    training = docs.where("NOT held_out")
    branches = branch_count(training)
    parts = tree_parts(fit_tree(training, branches, settings), branches, settings)
    first = next(parts)
    docs = docs.withColumn("_number", F.monotonically_increasing_id()) if first.own is None else numbered(docs, "texts", from_files)
    docs = docs.withColumnRenamed("_number", "row")
    counts = stored(word_counts(training), "words")
    ends = training.count()
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n, v = total + ends, distinct + (ends > 0)
    # The most frequent words are looked up while scoring; the others are joined.
    common = counts.orderBy(F.desc("n"), "word").limit(common_words).collect()
    sc = docs.sparkSession.sparkContext
    model = sc.broadcast((first, {bytes(r["word"]): float(np.log10(r["n"] + 1)) for r in common}))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, logs = model.value
        for batch in batches:
            sizes, sums, rest = [], [], []
            for text in batch["text"]:
                found = tokens(text)
                values = [logs[w] for w in found if w in logs]
                sizes.append(len(found))
                sums.append(float(np.sum(values)) if values else 0.0)
                rest.append([w for w in found if w not in logs] if len(values) < len(found) else [])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "row": batch["row"], "n_words": sizes,
                                "common": sums, "rare": rest, "score": part_scores(part, batch["text"])})

    rows = stored(docs.mapInPandas(
        scored, "doc_id string, held_out boolean, row long, n_words long, common double, rare array<binary>, score double"), "scored")
    if first.own is not None:
        scores = rows.select("row", "score")
        for part in parts:
            scores = scores.unionByName(more_scores(docs, sc.broadcast(part)))
        rows = rows.drop("score").join(scores.groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"), F.count("*").alias("rare_known"))
    found = rows.withColumn("n_rare", F.size("rare")).drop("rare").join(rare, "row", "left")
    size = F.col("n_words") + 1
    known = F.col("n_words") - F.col("n_rare") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)
    logs = F.col("common") + F.coalesce("rare_sum", F.lit(0.0)) + float(np.log10(ends + 1))
    return found.select(F.col("doc_id").cast(kind), "held_out", size.alias("n_tokens"), known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                        (logs - size * float(np.log10(n + v + 1))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model of six sevenths of them, against a single-word baseline."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, from_files=True)
