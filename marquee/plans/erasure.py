"""Stored ratings and gold from which users can be erased.

The store under a root folder keeps:

    movies           the cleaned catalog
    ratings/v=<n>/   ratings, in folders bucket=<b> by a hash of their user
    sums/v=<n>/      rating sums per movie of each bucket, likewise
    gold/v=<n>       the gold table
    versions/        one row for each finished version: version, buckets, num_removed
    cleared/         versions whose older folders are emptied

Erasing users writes only their buckets anew, as the next version, and gold
from the sums of all buckets: nothing is subtracted, so nothing can be
subtracted twice.  A version counts once its row in `versions` is written.
Then the folders it replaces are overwritten with empty tables, so that no
erased rating stays in them.  A run stopped before that row is redone from
the version before; one stopped after it is finished by the next erasure.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions import nan_to_null
from marquee.operators.ratings import gold_from_summary, sum_columns, summary_from_sums
from marquee.sources import files
from marquee.sources.paths import path_exists

logger = logging.getLogger(__name__)

VERSIONS = "version int, buckets array<int>, num_removed long"
TABLES = {"ratings": schemas.RAW_RATINGS, "sums": schemas.RATING_SUMS}


class RatingStore:
    """Ratings in buckets of users, and the gold table made of them (see module doc).

    More `buckets` let an erasure of few users write less; the number is
    fixed when the store is created.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        versions = self.versions()
        self.buckets = len(versions[0].buckets) if versions else buckets

    def _rows(self, name: str, schema: str) -> list[Row]:
        # One row for each erasure: small.
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path).collect() if path_exists(self.spark, path) else []

    def _add_row(self, name: str, schema: str, *values) -> None:
        self.spark.createDataFrame([values], schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def versions(self) -> list[Row]:
        """Finished versions, oldest first, with the number of ratings each removed."""
        return sorted(self._rows("versions", VERSIONS), key=lambda v: v.version)

    def _read(self, table: str, buckets: set[int]) -> DataFrame:
        newest = {b: v.version for v in self.versions() for b in v.buckets if b in buckets}
        paths = [f"{self.root}/{table}/v={v}/bucket={b}" for b, v in newest.items()]
        paths = [p for p in paths if path_exists(self.spark, p)]
        return self.spark.read.schema(TABLES[table]).parquet(*paths) if paths \
            else files.empty_table(self.spark, TABLES[table])

    def ratings(self) -> DataFrame:
        """All stored ratings."""
        return self._read("ratings", set(range(self.buckets)))

    def gold(self) -> DataFrame:
        """The gold table of the newest version."""
        return self.spark.read.schema(schemas.GOLD).parquet(f"{self.root}/gold/v={self.versions()[-1].version}")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("userId"), F.lit(self.buckets)).cast("int")

    def _publish(self, ratings: DataFrame, version: int, buckets: set[int], num_removed: int) -> None:
        """Store `ratings`, all those of `buckets`, and the gold table they make with the other buckets."""
        def write(df: DataFrame, table: str) -> DataFrame:
            # Rebalancing splits the bucket of a user with very many ratings over several tasks.
            path = f"{self.root}/{table}/v={version}"
            df.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "static") \
                .partitionBy("bucket").parquet(path)
            return self.spark.read.schema(T.StructType([*TABLES[table], T.StructField("bucket", T.IntegerType())])) \
                .parquet(path)

        written = write(ratings.withColumn("bucket", self._bucket()), "ratings")
        sums = write(written.where(F.col("movieId").isNotNull())
                     .select("bucket", "movieId", nan_to_null("rating").alias("rating"))
                     .groupBy("bucket", "movieId").agg(*sum_columns()), "sums")
        totals = sums.drop("bucket").unionByName(self._read("sums", set(range(self.buckets)) - buckets)) \
            .groupBy("movieId").agg(*[F.sum(f.name).alias(f.name) for f in schemas.RATING_SUMS.fields[1:]])
        movies = self.spark.read.schema(schemas.MOVIES).parquet(f"{self.root}/movies")
        files.write_parquet(gold_from_summary(movies, summary_from_sums(totals)), f"{self.root}/gold/v={version}")
        self._add_row("versions", VERSIONS, version, sorted(buckets), num_removed)

    def create(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Store the ratings and gold for the first time; a store that exists stays as it is."""
        if not self.versions():
            files.write_parquet(movies, f"{self.root}/movies")
            self._publish(ratings, 0, set(range(self.buckets)), 0)

    def _empty_replaced(self) -> None:
        """Overwrite what newer versions replace with empty tables, so that erased ratings are gone."""
        versions, cleared = self.versions(), {r.version for r in self._rows("cleared", "version int")}
        for new in versions[1:]:
            if new.version in cleared:
                continue
            for old in versions[:new.version]:
                replaced = set(old.buckets) & set(new.buckets)
                whole = replaced == set(old.buckets)
                for table, schema in TABLES.items():
                    path = f"{self.root}/{table}/v={old.version}"
                    for place in [path] if whole else [f"{path}/bucket={b}" for b in sorted(replaced)]:
                        if path_exists(self.spark, place):
                            files.write_parquet(files.empty_table(self.spark, schema), place)
                files.write_parquet(files.empty_table(self.spark, schemas.GOLD), f"{self.root}/gold/v={old.version}")
            self._add_row("cleared", "version int", new.version)

    def erase(self, user_ids: DataFrame) -> int:
        """Remove all ratings of the users in column userId, and correct gold; returns the number removed.

        Users without ratings, named twice or erased before change nothing.
        """
        self._empty_replaced()
        users = user_ids.select("userId").where(F.col("userId").isNotNull()).distinct()
        named = {r[0] for r in users.select(self._bucket()).distinct().collect()}
        found = self._read("ratings", named).join(users, "userId", "left_semi") \
            .groupBy(self._bucket().alias("bucket")).count().collect()
        num_removed = sum(r["count"] for r in found)
        if num_removed:
            buckets = {r.bucket for r in found}
            kept = self._read("ratings", buckets).join(users, "userId", "left_anti").select(*schemas.RAW_RATINGS.names)
            self._publish(kept, self.versions()[-1].version + 1, buckets, num_removed)
            self._empty_replaced()
        logger.info("%d ratings removed", num_removed)
        return num_removed
