"""The raw input tables as stored in Parquet: one file or folder per table.

Columns are selected and cast by name, so extra columns and another column
order are accepted, and only the columns a query uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.paths import path_exists


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def raw_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog as exported: movieId, title and genres, all text."""
    return _typed(spark.read.parquet(table_path(base_dir, "raw_movies")), schemas.RAW_MOVIES)


def stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table as it is stored, for jobs that check its columns; None if it is missing."""
    path = table_path(base_dir, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def raw_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating log: userId, movieId, rating, timestamp (seconds, UTC)."""
    return _typed(spark.read.parquet(table_path(base_dir, "raw_ratings")), schemas.RAW_RATINGS)


def query_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log of lookup requests, arguments as sent."""
    return _typed(spark.read.parquet(table_path(base_dir, "query_requests")),
                  schemas.QUERY_REQUESTS)
