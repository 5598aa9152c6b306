"""Gold published on the first of every month, and requests answered from what was published then.

The store under a root folder keeps:

    gold/<id>   gold rows of the versions published by one run, with published_at
    versions/   one row for each version: published_at, num_rows, folder

A version holds the ratings made before its moment.  It is listed in
`versions` after its rows are written and never written again, so a run that
stops halfway leaves nothing that readers see.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators import lookups
from marquee.operators.ratings import counted_ratings_at, gold_from_summary, sum_columns, summary_from_sums
from marquee.sources import files
from marquee.sources.paths import path_exists

logger = logging.getLogger(__name__)

VERSIONS = "published_at long, num_rows long, folder string"


def first_of_month(seconds: Column) -> Column:
    """The beginning (UTC) of the calendar month of a moment, both in seconds since 1970."""
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.unix_date(F.trunc(day, "month")).cast("long") * 86400


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def running_totals(ratings: DataFrame, moments: list[int]) -> DataFrame:
    """Rating sums of every movie at the ascending `moments`, of the ratings made before each.

    One row for each time they change: they hold from the moment `since` up to
    the moment `until`, where the next row begins, or to the end where it is
    null.  A movie that is rated no more thus has no row for later moments.
    """
    counted_from = F.array_min(F.filter(_longs(moments), lambda m: m > F.col("timestamp")))
    sums = counted_ratings_at(ratings).where(F.col("timestamp") < moments[-1]) \
        .groupBy("movieId", counted_from.alias("since")).agg(*sum_columns())
    by_since = Window.partitionBy("movieId").orderBy("since")
    until_now = by_since.rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("movieId", "since", F.lead("since").over(by_since).alias("until"),
                       *[F.sum(c).over(until_now).alias(c) for c in ("rating_sum", "rating_rest", "num_ratings")])


class PublishedGold:
    """Monthly versions of the gold table under `root` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> DataFrame:
        """published_at (seconds since 1970), num_rows and folder of every version: one row a month."""
        path = f"{self.root}/versions"
        if not path_exists(self.spark, path):
            return files.empty_table(self.spark, VERSIONS)
        return self.spark.read.schema(VERSIONS).parquet(path)

    def gold(self) -> DataFrame:
        """The gold rows of all versions, with published_at."""
        schema = T.StructType([*schemas.GOLD.fields, T.StructField("published_at", T.LongType())])
        folders = sorted({r.folder for r in self.versions().collect()})
        return self.spark.read.schema(schema).parquet(*folders) if folders else files.empty_table(self.spark, schema)

    def publish(self, movies: DataFrame, ratings: DataFrame, moments: list[int]) -> None:
        """Publish the versions of `moments` that are not yet there.

        The log is read once.  A movie's totals are copied to all versions that
        they hold for only when these are written (see running_totals).
        """
        new = sorted(set(moments) - {r.published_at for r in self.versions().collect()})
        if not new:
            return
        totals = running_totals(ratings, new)
        counted = F.filter(_longs(new), lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
        gold = gold_from_summary(movies, summary_from_sums(totals, "since", "until"), keep=("since", "until"))
        folder = f"{self.root}/gold/{uuid.uuid4().hex}"
        files.write_parquet(gold.withColumn("published_at", F.explode(counted)).drop("since", "until"), folder)
        counts = {r.published_at: r["count"] for r in
                  self.spark.read.parquet(folder).groupBy("published_at").count().collect()}
        rows = [(m, counts.get(m, 0), folder) for m in new]
        for moment, num_rows, _ in rows:
            logger.info("gold published at %d: %d rows", moment, num_rows)
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")


def replay_requests(spark: SparkSession, movies: DataFrame, ratings: DataFrame, requests: DataFrame, root: str,
                    seed: int) -> DataFrame:
    """Answer each recommendation request from the newest gold version published when it arrived.

    Missing versions are published first.  One row per request: request_id,
    published_at, num_candidates, status and the drawn candidate, the same
    draw as lookups.recommend_batch makes with that version as gold.
    """
    asked = requests.where(F.col("endpoint") == "recommend") \
        .withColumn("arrived", F.floor(F.unix_micros(F.col("requested_at").cast("timestamp")) / 1_000_000))
    store = PublishedGold(spark, root)
    # One row for each month with requests.
    store.publish(movies, ratings, [r[0] for r in asked.select(first_of_month(F.col("arrived"))).distinct().collect()])
    moments = sorted(r.published_at for r in store.versions().collect())
    every = F.array(*[F.lit(m) for m in moments]).cast("array<long>")
    asked = asked.withColumn("published_at", F.array_max(F.filter(every, lambda m: m <= F.col("arrived"))))
    answers = lookups.recommend_batch_by_version(store.gold(), asked, "published_at", seed)
    return answers.withColumn("published_at", F.timestamp_seconds("published_at"))
