"""Requests answered as they arrive, against fixed catalog and gold snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators.lookups import ANSWER_COLUMNS, answer_requests
from marquee.sources.files import empty_table
from marquee.sources.paths import path_exists
from marquee.streaming.sources import run, stream_table


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, schemas.QUERY_REQUESTS, file_glob,
                        max_files_per_trigger)


def stream_answer_requests(spark: SparkSession, movies_path: str, gold_path: str,
                           source: DataFrame, answers_path: str, checkpoint_root: str,
                           seed: int, available_now: bool = True) -> DataFrame:
    """Append the answers of each micro-batch of requests to the answers table.

    `movies_path` and `gold_path` are Parquet snapshots written before the
    stream starts.  Each batch is answered exactly as the batch job answers
    it (answers depend only on the request, the snapshots and the seed) and
    written to answers/batch=<id>; a replayed batch overwrites its own
    folder, so no request is answered twice.  Returns the answers table.
    """
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    gold = spark.read.schema(schemas.GOLD).parquet(gold_path)
    root = answers_path.rstrip("/")
    catalog_empty = movies.isEmpty()

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Both endpoints read the batch; keep it while it is answered.
        batch = batch.persist()
        try:
            answers = answer_requests(movies, gold, batch, seed, catalog_empty)
            answers.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")
        finally:
            batch.unpersist()

    run(source.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/answers"),
        available_now)
    if not path_exists(spark, root):
        return empty_table(spark, _answer_schema())
    return spark.read.parquet(root).select(*ANSWER_COLUMNS)


def _answer_schema() -> str:
    return ("request_id bigint, endpoint string, status string, rank int, movieId bigint, "
            "title string, year int, genre string, average_rating double, num_ratings bigint")
