"""The lookup service's work as one batch job over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.lookups import answer_requests
from marquee.sources import files


def answer_request_log(spark: SparkSession, movies: DataFrame, gold: DataFrame,
                       requests: DataFrame, answers_path: str,
                       seed: int | None = None) -> DataFrame:
    """Answer every logged request once and store the answers table.

    The catalog and gold tables are each read once for all requests; the
    answers are written to `answers_path` (overwritten) and returned as
    stored.
    """
    files.write_parquet(answer_requests(movies, gold, requests, seed), answers_path)
    return spark.read.parquet(answers_path)
