"""Streaming reads of the raw tables, in file (arrival) order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.sources.paths import is_directory


def stream_table(spark: SparkSession, folder: str, schema: T.StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A streaming DataFrame over the Parquet files of `folder`.

    `file_glob` restricts the files read (for a folder holding several
    tables); files are taken oldest first, `max_files_per_trigger` per
    micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_parquet_table(spark: SparkSession, table_path: str, schema: T.StructType,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one table stored as a Parquet folder or as a
    single Parquet file (then its folder is watched for that file name)."""
    if is_directory(spark, table_path):
        return stream_table(spark, table_path, schema, None, max_files_per_trigger)
    folder, _, name = table_path.rstrip("/").rpartition("/")
    return stream_table(spark, folder or ".", schema, name, max_files_per_trigger)


def run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer.  With `available_now`, process what has arrived
    and stop (the call returns when done); otherwise run on a timer."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()
