"""Provider feeds as batch tables or as streams of newly arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.tables import read_table


def read_feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of feed ``name`` in ``folder`` as they arrive.

    Files named ``name.parquet`` (or under a ``name.parquet`` folder) are picked
    up in arrival order; the schema comes from the files already present.
    """
    schema = read_table(spark, folder, name).schema
    table_path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, table_path):
        return reader.parquet(table_path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.isDirectory(hadoop_path))
