"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import work_path

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text between white space; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


ROWS_PER_TASK = 250_000


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """Spread a table of at most ``rows`` narrow rows over no more tasks than it needs.

    What fits one task is then grouped and joined there without any shuffle.
    """
    return df.coalesce(-(-rows // ROWS_PER_TASK) or 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place_in_files(df: DataFrame) -> Column | None:
    """A row's part file and its place there as one number; None unless there is one Parquet file or all are numbered parts."""
    if len(df.inputFiles()) == 1 and df.inputFiles()[0].endswith(".parquet"):
        return F.col("_metadata.row_index")
    parts = [re.search(r"part-(\d+)[^/]*$", path) for path in df.inputFiles()]
    if not parts or not all(parts) or len({int(p[1]) for p in parts}) < len(parts):
        return None
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")


def numbered(df: DataFrame, name: str, from_files: bool = False) -> DataFrame:
    """``df`` with a number of its own for each row (_number) that stays the same however often it is read.

    The table is stored for this, unless ``from_files`` promises that its rows come straight from one table of Parquet
    files, filtered at most: then they are numbered where they lie.
    """
    number = _place_in_files(df) if from_files else None
    if number is not None:
        return df.withColumn("_number", number)
    return stored(df.withColumn("_number", F.monotonically_increasing_id()), name)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Ask for a broadcast only if ``df`` is counted to be small; beyond that Spark shuffles both sides.

    Pass a stored table: its rows are counted first.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
