"""Passages that several documents share, by a sparse suffix array over words.

A suffix array of a corpus would hold one suffix per word. Here a suffix is kept
only where the text itself selects it: every window of ``MIN_WORDS`` words
selects the place of the least hash of any ``SEED`` words inside it. Equal windows
select the same place, so a passage that two documents share has a kept suffix
at the same word in both. About one suffix in twenty is kept.

The kept suffixes are sorted. Neighbours that begin with the same words are
compared word by word, to the right and to the left, as far as the windows that
selected them reach, and mark what they share once it is long enough. Suffixes that agree as far
as that are one entry of the array, however many documents hold them.

Some beginnings go on in so many ways that neighbours in the sort order do not show all
matches. There, and only there, windows are compared by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import broadcast_up_to, numbered, stored
from paddock.sources.tables import read_table

MIN_WORDS = 50
SEED = 10  # MIN_WORDS is a multiple, so a window's hash combines those of its parts
NEIGHBOURS = 16
MAX_BROADCAST_ROWS = 1_000_000


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of several columns of numbers."""
    found = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        found = (found ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def _joined(hashes: np.ndarray, parts: int, apart: int) -> np.ndarray:
    """A hash, at every position, of ``parts`` hashes that lie ``apart`` from each other."""
    size = len(hashes) - (parts - 1) * apart
    return _mixed([hashes[i * apart:i * apart + size] for i in range(parts)])


def _place_of_least(values: np.ndarray, size: int) -> np.ndarray:
    """Where the first minimum of every ``size`` consecutive values lies."""
    at, done = np.arange(len(values)), 1
    while done < size:
        step = min(done, size - done)
        later = values[step:] < values[:-step]
        at = np.where(later, at[step:], at[:-step])
        values = np.where(later, values[step:], values[:-step])
        done += step
    return at


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``SEED`` words and of the window that start at each word."""
    seeds = _joined(np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)), SEED, 1)
    return seeds, _joined(seeds, MIN_WORDS // SEED, SEED)


def kept_suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes that windows select: _number, at (word), before, after, seed and context.

    The windows that select a suffix reach from ``before`` words left of it to
    ``after`` words right of it. ``context`` is a hash of all these words.
    """

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number, text in zip(batch["_number"], batch["text"], strict=True):
                words = _words(text)
                if len(words) < MIN_WORDS:
                    continue
                seeds, windows = _hashes(words)
                at = _place_of_least(seeds, MIN_WORDS - SEED + 1)
                first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
                last = np.append(first[1:], len(at)) - 1
                at = at[first]
                context = _mixed([windows[first], windows[last], at - first, last - first])
                found.append((np.full(len(at), number), at, at - first, last + MIN_WORDS - at, seeds[at].view(np.int64), context.view(np.int64)))
            if found:
                names = ["_number", "at", "before", "after", "seed", "context"]
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return docs.select("_number", "text").mapInPandas(select, "_number long, at int, before int, after int, seed long, context long")


def _with_words(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """Entries of the array with the words around them: ``right``, and ``left`` from the nearest word on.

    Entries whose beginning is common get the hashes of their windows instead.
    """
    names = ["seed", "context", "most", "at", "before", "after", "common"]
    places = entries.groupBy(F.col("least").alias("_number")).agg(F.collect_list(F.struct(*names)).alias("places"))
    rows = docs.select("_number", "text").join(places, "_number").select("_number", "text", *[f"places.{n}" for n in names])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                number, text, *columns = row
                out = pd.DataFrame(dict(zip(names, columns, strict=True)))
                words = _words(text)
                windows = _hashes(words)[1].view(np.int64) if out["common"].any() else None
                left, right, hashes = [], [], []
                for at, before, after, common in zip(out["at"], out["before"], out["after"], out["common"], strict=True):
                    left.append(None if common else b" ".join(words[at - before:at][::-1]))
                    right.append(None if common else b" ".join(words[at:at + after]))
                    hashes.append(windows[at - before:at + after - MIN_WORDS + 1] if common else None)
                yield out.drop(columns=["at", "common"]).assign(least=number, left=left, right=right, windows=hashes)

    return rows.mapInPandas(
        cut, "seed long, context long, least long, most long, before int, after int, left binary, right binary, windows array<long>")


def _word_codes(texts: pa.Array, width: int) -> np.ndarray:
    """One row per text, one number per word; equal words have equal numbers."""
    lists = pc.split_pattern(texts, b" ")
    codes = np.full((len(texts), width), -1, dtype=np.int32)
    codes[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy()
    return codes


def _in_common(codes: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """With how many equal words the texts ``a`` and ``b`` begin."""
    differ = codes[a] != codes[b]
    equal = np.where(differ.any(axis=1), differ.argmax(axis=1), codes.shape[1])
    return np.minimum(equal, np.minimum(size[a], size[b]))


def _extended(table: pa.Table) -> pa.RecordBatch:
    """Compare sorted suffixes with their neighbours and return how far each matches one of another document."""
    seed, least, most, before, after = (table[n].to_numpy() for n in ["seed", "least", "most", "before", "after"])
    lefts = _word_codes(table["left"].combine_chunks(), MIN_WORDS)
    rights = _word_codes(table["right"].combine_chunks(), MIN_WORDS)
    left, right = np.zeros(len(seed), dtype=np.int32), np.zeros(len(seed), dtype=np.int32)
    for apart in range(1, min(NEIGHBOURS, len(seed))):
        a = np.flatnonzero(seed[apart:] == seed[:-apart])
        a = a[np.minimum(least[a], least[a + apart]) != np.maximum(most[a], most[a + apart])]
        b = a + apart
        to_left, to_right = _in_common(lefts, before, a, b), _in_common(rights, after, a, b)
        enough = to_left + to_right >= MIN_WORDS
        for side in (a[enough], b[enough]):
            left[side] = np.maximum(left[side], to_left[enough])
            right[side] = np.maximum(right[side], to_right[enough])
    found = pa.table({"seed": table["seed"], "context": table["context"], "left": left, "right": right})
    return found.filter(pa.array(right > 0)).combine_chunks()


def compare_neighbours(entries: DataFrame) -> DataFrame:
    """What entries share with their neighbours in the sorted array: seed, context, left, right (words)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            # The last beginning may go on in the next batch.
            seeds = table["seed"].to_numpy()
            ready = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
            rest = table.slice(ready)
            if ready:
                yield from _extended(table.slice(0, ready)).to_batches()
        if rest is not None and len(rest):
            yield from _extended(rest).to_batches()

    columns = ["seed", "context", "least", "most", "before", "after", "left", "right"]
    ordered = entries.select(*columns).repartition("seed").sortWithinPartitions("seed", "right")
    return ordered.mapInArrow(compare, "seed long, context long, left int, right int")


def compare_windows(entries: DataFrame) -> DataFrame:
    """The same as :func:`compare_neighbours`, for any number of entries that begin alike, by the hashes of their windows."""
    windows = entries.select("seed", "context", "least", "most", "before", F.posexplode("windows").alias("place", "window"))
    found = windows.groupBy("seed", "window").agg(F.min("least").alias("first"), F.max("most").alias("final")).where("first <> final")
    found = broadcast_up_to(stored(found.select("seed", "window"), "repeated-windows"), MAX_BROADCAST_ROWS)
    left = F.col("before") - F.col("place")
    return windows.join(found, ["seed", "window"]).groupBy("seed", "context").agg(
        F.max(left).alias("left"), (MIN_WORDS - F.min(left)).alias("right"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Stretches of words that another row holds too: _number, start, end. ``docs`` has _number and text."""
    suffixes = stored(kept_suffixes(docs), "suffixes")
    array = stored(suffixes.groupBy("seed", "context").agg(
        F.min("_number").alias("least"), F.max("_number").alias("most"), F.min_by("at", "_number").alias("at"),
        F.min("before").alias("before"), F.min("after").alias("after")), "suffix-array")
    # Entries of several documents are repeated as a whole. Others may share a part with an entry that begins alike.
    alone = F.col("least") == F.col("most")
    seeds = array.groupBy("seed").agg(
        F.min("least").alias("first"), F.max("most").alias("final"), F.count("*").alias("n"), F.count_if(alone).alias("open"))
    seeds = stored(seeds.where("first <> final AND n > 1 AND open > 0").select("seed", (F.col("n") > NEIGHBOURS).alias("common")), "seeds")
    entries = stored(_with_words(array.join(broadcast_up_to(seeds, MAX_BROADCAST_ROWS), "seed"), docs), "compared-suffixes")
    shared = compare_neighbours(entries.where("windows IS NULL")).unionByName(compare_windows(entries.where("windows IS NOT NULL")))
    whole = array.where(~alone).select("seed", "context", F.col("before").alias("left"), F.col("after").alias("right"))
    shared = shared.join(array.where(alone).select("seed", "context"), ["seed", "context"], "left_semi")
    marks = broadcast_up_to(stored(whole.unionByName(shared), "shared-suffixes"), MAX_BROADCAST_ROWS)
    return suffixes.join(marks, ["seed", "context"]).select(
        "_number", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))


def repeated_passages(docs: DataFrame, from_files: bool = False) -> DataFrame:
    """Passages of at least 50 words that also occur in another document.

    One row per document that has any: doc_id, n_words (words inside them) and
    passages (start and end of each by word, end exclusive, in order). Words are
    split at ASCII white space and compared with A-Z lower-cased. Documents that
    repeat each other as a whole are one long passage. NULL and shorter texts have
    no passages. Repeated rows count as separate documents, whatever their doc_id.
    For ``from_files`` see :func:`~paddock.llm.shared.numbered`.
    """
    docs = numbered(docs.select("doc_id", "text"), "texts", from_files)
    rows = repeated_spans(docs).groupBy("_number").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    # Stretches that overlap or touch are one passage. Later ones never end earlier.
    firsts = F.filter("spans", lambda s, i: (i == 0) | (s["start"] > F.get("spans", i - 1)["end"]))
    lasts = F.filter("spans", lambda s, i: (i == F.size("spans") - 1) | (F.get("spans", i + 1)["start"] > s["end"]))
    passages = F.zip_with(firsts, lasts, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))
    n_words = F.aggregate("passages", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    found = rows.select("_number", passages.alias("passages")).withColumn("n_words", n_words)
    return docs.select("_number", "doc_id").join(found, "_number").select("doc_id", "n_words", "passages")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share long passages with others, and where."""
    return repeated_passages(read_table(spark, data_dir, "documents"), from_files=True)
