"""File formats of the processed and gold layers, and the raw catalog CSV.

Every reader takes an explicit schema or casts by column name, so nothing is
inferred.  Writers overwrite their target and write part-file folders, so a
large table is written by all tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions import coerce_year, format_genre_list, nan_to_null, parse_genre_list
from marquee.sources.paths import path_exists

# CSV options that keep values exactly: inner quotes doubled rather than
# backslash-escaped, no trimming, quoted line breaks, '' distinct from null.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def require_columns(df: DataFrame, names, header: list[str] | None = None) -> DataFrame:
    """Check that every name is a column (case-sensitive); select them by place.

    A further column that differs only in case does no harm.  header: the
    columns' names in their file, where the reader had to change them.
    """
    found = header or df.columns
    missing = [n for n in names if n not in found]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    by_place = df.toDF(*[f"_{i}" for i in range(len(found))])
    return by_place.select(*[F.col(f"_{found.index(n)}").alias(n) for n in names])


def csv_header(df: DataFrame) -> list[str]:
    """The header names of a CSV table.

    The reader adds their place to names that differ only in case (movieId0,
    MOVIEID1); this takes it off again.
    """
    names = df.columns
    bare = [n.removesuffix(str(i)) for i, n in enumerate(names)]
    changed = [n != b for n, b in zip(names, bare)]
    repeated = [b.lower() for b, c in zip(bare, changed) if c]
    return [b if c and repeated.count(b.lower()) > 1 else n for n, b, c in zip(names, bare, changed)]


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """No rows, with `schema` (a StructType or a DDL string); built on the JVM."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row(spark: SparkSession, **values) -> DataFrame:
    """A single row of literal values, built on the JVM (no Python workers)."""
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def scan_movies_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Raw catalog CSV with a header: movieId, title, genres as text.

    Columns are found by exact name in any order; extra columns are ignored.
    `multi_line` allows quoted line breaks inside titles; turn it off for very
    large files so that Spark can split them.  Raises MissingColumnsError
    when a required column is absent.
    """
    options = dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower())
    raw = spark.read.options(**options).csv(path)
    return require_columns(raw, ("movieId", "title", "genres"), csv_header(raw))


def scan_or_empty(spark: SparkSession, path: str, reader, schema: T.StructType) -> DataFrame:
    """`reader(spark, path)`, or no rows when the path or a column is missing."""
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    try:
        return reader(spark, path)
    except MissingColumnsError:
        return empty_table(spark, schema)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings CSV with a header; columns cast by name; NaN read as null."""
    raw = spark.read.options(**dict(CSV_READ_OPTIONS, multiLine="false")).csv(path)
    return require_columns(raw, ("userId", "movieId", "rating", "timestamp"),
                           csv_header(raw)).select(
        F.col("userId").try_cast("bigint").alias("userId"),
        F.col("movieId").try_cast("bigint").alias("movieId"),
        nan_to_null(F.col("rating").try_cast("double")).alias("rating"),
        F.col("timestamp").try_cast("bigint").alias("timestamp"))


def scan_movies_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Cleaned catalog records from JSON with the declared types.

    JSON Lines by default; `multi_line=True` reads files holding one array.
    """
    return (spark.read.schema(schemas.MOVIES)
            .option("multiLine", str(multi_line).lower())
            .json(path))


def scan_analytics_csv(spark: SparkSession, path: str) -> DataFrame:
    """The gold CSV read back with the declared types; list text parsed."""
    raw = spark.read.options(**dict(CSV_READ_OPTIONS)).csv(path)
    raw = require_columns(raw, ("movieId", "title", "year", "genres",
                                "average_rating", "num_ratings"))
    return raw.select(
        F.col("movieId").cast("bigint").alias("movieId"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        coerce_year("year").alias("year"),
        parse_genre_list("genres").alias("genres"),
        F.col("average_rating").cast("double").alias("average_rating"),
        F.col("num_ratings").cast("bigint").alias("num_ratings"))


def scan_id_title_year_csv(spark: SparkSession, path: str) -> DataFrame:
    """The id-title-year export read back with the declared types."""
    raw = spark.read.options(**dict(CSV_READ_OPTIONS)).csv(path)
    raw = require_columns(raw, ("movieId", "title", "year"))
    return raw.select(F.col("movieId").cast("bigint").alias("movieId"),
                      F.coalesce(F.col("title"), F.lit("")).alias("title"),
                      coerce_year("year").alias("year"))


def scan_sorted_text(spark: SparkSession, path: str, column: str = "genre") -> DataFrame:
    """Lines of a text output as one string column."""
    return spark.read.text(path).withColumnRenamed("value", column)


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON records, null fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_sorted_text(df: DataFrame, column: str, path: str) -> None:
    """Overwrite `path` with one value per line in ascending code-point order.

    The sort is a range-partitioned global sort, so the part files, read in
    name order, hold the values in order.
    """
    df.select(F.col(column).cast("string")).orderBy(column).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, headers) -> None:
    """Overwrite `path` with headered CSV, columns in the given order."""
    df.select(*headers).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_analytics_csv(gold: DataFrame, path: str) -> None:
    """Write the gold table as CSV, the genre list as list text."""
    write_csv(gold.withColumn("genres", format_genre_list("genres")), path,
              ["movieId", "title", "year", "genres", "average_rating", "num_ratings"])


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
