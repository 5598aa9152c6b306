"""The gold table maintained while ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators.ratings import (
    GOLD_COLUMNS,
    gold_from_summary,
    rating_sums,
    summary_from_sums,
)
from marquee.sources.files import empty_table
from marquee.streaming.sources import run, stream_table
from marquee.streaming.changelog import ChangeLog


def raw_ratings_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, schemas.RAW_RATINGS, file_glob, max_files_per_trigger)


def stream_movie_analytics(spark: SparkSession, movies: DataFrame, source: DataFrame,
                           root: str, checkpoint_root: str, available_now: bool = True,
                           min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD,
                           compact_every: int = 16) -> DataFrame:
    """Keep gold current as ratings stream in; returns the stored gold table.

    The state store holds a running (sum, count) per movie; no watermark is
    set, so late rows count like any other and nothing is dropped.  Each
    micro-batch receives the new totals of the movies it touched and stores
    the gold rows of those movies as a change batch (see ChangeLog): the
    write grows with the batch's changes, not with the table, and every
    `compact_every`-th batch stores the whole table.  Counts only grow, so a
    movie never leaves gold once in it; a replayed batch rewrites the same
    rows.
    """
    gold_log = ChangeLog(spark, f"{root.rstrip('/')}/gold", "movieId", schemas.GOLD,
                         compact_every)
    totals = rating_sums(source)

    def publish(changed: DataFrame, batch_id: int) -> None:
        # The batch is read more than once on full batches; keep it rather
        # than run the stateful aggregation again.
        changed = changed.persist()
        try:
            updated = gold_from_summary(movies, summary_from_sums(changed), min_ratings)
            gold_log.write(updated.select(*GOLD_COLUMNS), batch_id)
        finally:
            changed.unpersist()

    run(totals.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/movie_analytics"),
        available_now)
    stored = gold_log.read()
    if stored is None:
        return empty_table(spark, schemas.GOLD)
    return stored
