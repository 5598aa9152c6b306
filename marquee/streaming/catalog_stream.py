"""Catalog rows cleaned as they arrive, and genre counts kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.catalog import clean_movies
from marquee.sources.files import empty_table
from marquee.streaming.sources import run, stream_table
from marquee.streaming.versioned import VersionedTable


def _cleaned(raw: DataFrame) -> DataFrame:
    # A bad id raises inside the micro-batch, which then commits nothing.
    return clean_movies(raw)


def stream_ingest_catalog(spark: SparkSession, source: DataFrame, processed_root: str,
                          checkpoint_root: str, available_now: bool = True
                          ) -> tuple[DataFrame, DataFrame]:
    """Append cleaned catalog rows to the processed catalog; keep the
    vocabulary current.  Returns (catalog, vocabulary) as stored.

    Two streams share the source: the catalog goes to a Parquet file sink,
    whose log makes each micro-batch's files visible exactly once; the
    vocabulary is a streaming count per genre token (aggregated map-side, so
    a popular genre costs one row per task), upserted into a versioned table
    by each micro-batch.
    """
    root = processed_root.rstrip("/")
    ckpt = checkpoint_root.rstrip("/")
    cleaned = _cleaned(source)
    run(cleaned.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{ckpt}/catalog")
        .option("path", f"{root}/movies"), available_now)
    vocabulary = VersionedTable(spark, f"{root}/vocabulary")
    # The id filter keeps the id check (and its failure) in this stream too.
    tokens = (cleaned.where(F.col("movieId").isNotNull())
              .select(F.explode("genres").alias("genre"))
              .where(F.col("genre") != schemas.NO_GENRES)
              .groupBy("genre").agg(F.count(F.lit(1)).alias("entries")))
    run(tokens.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id:
                      _upsert_kept(vocabulary, changed, "genre", batch_id))
        .option("checkpointLocation", f"{ckpt}/vocabulary"), available_now)
    stored = vocabulary.read()
    return (spark.read.schema(schemas.MOVIES).parquet(f"{root}/movies"),
            stored.select("genre") if stored is not None
            else empty_table(spark, "genre string"))


def stream_genre_counts(spark: SparkSession, source: DataFrame, counts_path: str,
                        checkpoint_root: str, available_now: bool = True) -> DataFrame:
    """Per-genre entry counts updated as catalog rows arrive.

    A streaming aggregation keeps one running count per genre in the state
    store; each micro-batch upserts the changed counts into a versioned
    table (see VersionedTable).  Returns the stored counts.
    """
    table = VersionedTable(spark, counts_path)
    # The id filter keeps the id check (and its failure) in this stream.
    counts = (_cleaned(source).where(F.col("movieId").isNotNull())
              .select(F.explode("genres").alias("genre"))
              .groupBy("genre").agg(F.count(F.lit(1)).alias("num_movies")))
    run(counts.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: _upsert_kept(table, changed, "genre", batch_id))
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/genre_counts"),
        available_now)
    stored = table.read()
    if stored is None:
        return empty_table(spark, "genre string, num_movies bigint")
    return stored


def _upsert_kept(table: VersionedTable, changed: DataFrame, key: str, batch_id: int) -> None:
    """Upsert a micro-batch, kept in memory while it is read twice."""
    changed = changed.persist()
    try:
        table.upsert(changed, key, batch_id)
    finally:
        changed.unpersist()


def raw_catalog_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, schemas.RAW_MOVIES, file_glob, max_files_per_trigger)
