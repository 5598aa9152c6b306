"""When movies entered and left the recommendation pool as their ratings came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import round_rating
from marquee.operators.ratings import counted_ratings_at, highly_rated, sum_columns, summary_from_sums

SUMS = ("rating_sum", "rating_rest", "num_ratings")
# Running totals start anew in each period of 64 days, so that no task sorts all ratings of a popular movie.
PERIOD = 64 * 86400


def _inside(sums: DataFrame, *keep: str) -> DataFrame:
    """`inside`: whether a movie with these sums is in the pool."""
    inside = highly_rated(round_rating("average_rating"), F.col("num_ratings"))
    return summary_from_sums(sums, *keep).withColumn("inside", F.coalesce(inside, F.lit(False)))


def pool_changes(ratings: DataFrame) -> DataFrame:
    """movieId, timestamp, num_ratings, inside: each second after which a movie is newly in or out of the pool.

    Ratings are added up by second, and running totals are taken in two
    steps: over the periods of a movie, then over the seconds of each.  So
    a movie with a large share of all ratings is spread over many tasks.
    """
    counted = counted_ratings_at(ratings).where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull()) \
        .withColumn("period", F.floor(F.col("timestamp") / PERIOD))
    earlier = Window.partitionBy("movieId").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.groupBy("movieId", "period").agg(*sum_columns()).select(
        "movieId", "period", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in SUMS])
    starts = _inside(starts.select("*", *[F.col(c).alias(f"start_{c}") for c in SUMS]),
                     "period", *[f"start_{c}" for c in SUMS]) \
        .drop("average_rating", "num_ratings").withColumnRenamed("inside", "start_inside")

    by_second = Window.partitionBy("movieId", "period").orderBy("timestamp")
    so_far = by_second.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counted.groupBy("movieId", "period", "timestamp").agg(*sum_columns()).join(starts, ["movieId", "period"]) \
        .select("movieId", "period", "timestamp", "start_inside",
                *[(F.col(f"start_{c}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))).alias(c) for c in SUMS])
    return _inside(totals, "period", "timestamp", "start_inside") \
        .withColumn("before", F.coalesce(F.lag("inside").over(by_second), "start_inside")) \
        .where(F.col("inside") != F.col("before")).select("movieId", "timestamp", "num_ratings", "inside")


def recommendable_periods(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row for each unbroken stay of a catalog movie in the pool.

    entered_at is the second from which it is in, left_at the first after that
    at which it is out, null if it still is in after its last rating, and
    num_ratings its count at entered_at.  Ratings without a time are left out.
    A movie changes sides rarely, so its changes are few beside its ratings.
    """
    changes = pool_changes(ratings).join(movies.select("movieId").distinct(), "movieId", "left_semi")
    following = F.lead("timestamp").over(Window.partitionBy("movieId").orderBy("timestamp"))
    return changes.withColumn("left_at", following).where("inside").select(
        "movieId", F.timestamp_seconds("timestamp").alias("entered_at"),
        F.timestamp_seconds("left_at").alias("left_at"), "num_ratings")
