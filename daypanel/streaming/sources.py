"""Streaming reads of the stored tables and the run helpers shared by the stream jobs.

A stored table is read as a file stream: every Parquet file that lands in
its folder becomes part of a micro-batch.  Jobs run with the available-now
trigger (process what is there, then stop) and keep their progress in a
checkpoint folder, so a later run picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daypanel.sources.tables import read_table, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in whatever store Spark reads it from."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isFile()


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``folder`` as a streaming DataFrame with the stored schema.

    A table stored as a single file is streamed from its folder with a file
    name filter; a table stored as a folder of parts is streamed directly.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(folder)
    return reader.parquet(path)


def stream_files(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A folder of Parquet files with the given schema as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
