"""Reading the race tables and writing result tables.

A table is found by name in a folder, as Parquet (``name.parquet``, file or
folder) or CSV with a header (``name.csv``). Reading a missing table is an
error, never an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.schema import RACE_ALIASES, RUNNER_ALIASES, TABLE_COLUMNS


class MissingTableError(FileNotFoundError):
    """Raised when a required input table does not exist."""


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` as Parquet, falling back to CSV (a file or a folder of files).

    CSV columns are read as text and cast to ``schema`` by name when given.
    """
    try:
        return spark.read.parquet(_join(folder, f"{name}.parquet"))
    except AnalysisException as parquet_error:
        if "PATH_NOT_FOUND" not in str(parquet_error) and "does not exist" not in str(parquet_error):
            raise
    try:
        df = read_csv_files(spark, _join(folder, f"{name}.csv"), RACE_ALIASES | RUNNER_ALIASES if name in TABLE_COLUMNS else None)
    except AnalysisException as csv_error:
        raise MissingTableError(f"table '{name}' not found in {folder}") from csv_error
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


# Marks a quoted empty field while reading, so that it stays an empty string
# instead of merging with the unquoted empty field that stands for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header row; quoted fields may hold commas, quotes and line breaks.

    An unquoted empty field is NULL and a quoted empty field ``""`` is the empty string.
    """
    reader = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("emptyValue", _EMPTY_MARK)
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    df = reader.csv(path)
    text_cols = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                 for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.withColumns(text_cols) if text_cols else df


def read_csv_files(spark: SparkSession, path: str, names: dict[str, str] | None = None) -> DataFrame:
    """Read all CSV files under ``path`` as text, matching columns by name: each file may have its own order and columns.

    Files with the same header are read together; a column that some files lack is NULL there. ``names`` maps other
    spellings of columns to their names.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # The first line of each file: the first one read of its first block.
    lines = lines.where("start = 0").withColumn("at", F.monotonically_increasing_id())
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).orderBy("file").collect():
        files.setdefault(row["header"], []).append(row["file"])
    if not files:
        return read_csv(spark, path)
    parts = [read_csv(spark, group).withColumnsRenamed(names or {}) for group in files.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to folder ``path`` as CSV with a header, replacing earlier output.

    Empty strings are written quoted and NULLs as empty fields, so both survive
    a read with :func:`read_csv`.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV to ``path`` and read it back with the original types."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, schema=df.schema)
    return back
