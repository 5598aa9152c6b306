"""Weeks in which unusually many users rate one movie, found while ratings arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.operators.ratings import sum_columns, summary_from_sums
from marquee.session import stored
from marquee.sources.files import empty_table
from marquee.streaming.changelog import ChangeLog
from marquee.streaming.sources import run

# A burst needs this many users in each of its weeks, and more than FACTOR times the usual number.
MIN_USERS = 5
FACTOR = 3
# Weeks before a week whose mean audience is the usual number.
WEEKS_BEFORE = 52

SUMS = schemas.RATING_SUMS.fields[1:]
MOVIE_WEEK = T.StructType([T.StructField("movieId", T.LongType()), T.StructField("week", T.LongType())])
BY_USER = T.StructType([T.StructField("movie_week", MOVIE_WEEK), T.StructField("userId", T.LongType()), *SUMS])
# A movie without a burst has one row without weeks, which replaces bursts reported for it earlier.
BURSTS = T.StructType([
    T.StructField("movieId", T.LongType()), T.StructField("first_week", T.DateType()),
    T.StructField("last_week", T.DateType()), T.StructField("num_users", T.LongType()),
    T.StructField("average_rating", T.DoubleType())])


def _monday(week: Column) -> Column:
    """The Monday of a week number; 1970 began on a Thursday."""
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def _added() -> list[Column]:
    return [F.sum(f.name).cast(f.dataType).alias(f.name) for f in SUMS]


def _counted(ratings: DataFrame) -> DataFrame:
    return ratings.select("userId", "movieId", "rating", "timestamp") \
        .where(F.col("movieId").isNotNull() & F.col("timestamp").isNotNull()
               & F.col("rating").isNotNull() & ~F.isnan("rating"))


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Rating sums for each movie, week (from Monday, UTC) and user."""
    week = F.floor((F.floor(F.col("timestamp") / 86400) + 3) / 7)
    return _counted(ratings).groupBy(F.struct("movieId", week.alias("week")).alias("movie_week"), "userId").agg(*sum_columns())


def find_bursts(by_user: DataFrame, min_users: int = MIN_USERS, factor: float = FACTOR) -> DataFrame:
    """The bursts of movies whose ratings_by_user are given.

    A week is busy when at least `min_users` users rate the movie, and more
    than `factor` times as many as in the mean of the 52 weeks before, weeks
    without ratings included.  Consecutive busy weeks form one burst.  A movie
    has one row for each week in the windows here, however many users rate it.
    The busy weeks are stored before their users are looked up: they are few,
    so Spark can send them to the ratings instead of shuffling all of these.
    """
    weeks = by_user.groupBy("movie_week").agg(F.count("userId").alias("num_users")).select("movie_week.*", "num_users")
    by_week = Window.partitionBy("movieId").orderBy("week")
    before = F.coalesce(F.sum("num_users").over(by_week.rangeBetween(-WEEKS_BEFORE, -1)), F.lit(0))
    busy = weeks.withColumn("before", before) \
        .where((F.col("num_users") >= min_users) & (F.col("num_users") * WEEKS_BEFORE > F.col("before") * factor)) \
        .withColumn("run", F.col("week") - F.row_number().over(by_week))
    of_run = Window.partitionBy("movieId", "run")
    busy = stored(busy.select(F.struct("movieId", "week").alias("movie_week"), F.min("week").over(of_run).alias("first"),
                              F.max("week").over(of_run).alias("last")), "busy_weeks")
    # A user who rates in several weeks of a burst is one user.
    users = by_user.join(busy, "movie_week") \
        .groupBy(F.col("movie_week.movieId").alias("movieId"), "first", "last", "userId").agg(*_added())
    bursts = users.groupBy("movieId", "first", "last").agg(F.count("userId").alias("num_users"), *_added())
    return summary_from_sums(bursts, "first", "last", "num_users").select(
        "movieId", _monday(F.col("first")).alias("first_week"), _monday(F.col("last")).alias("last_week"),
        "num_users", "average_rating")


def stream_rating_bursts(spark: SparkSession, source: DataFrame, root: str, checkpoint_root: str,
                         min_users: int = MIN_USERS, factor: float = FACTOR, available_now: bool = True,
                         compact_every: int = 16) -> DataFrame:
    """Keep every movie's bursts current as ratings stream in; returns the stored bursts.

    Each micro-batch adds its ratings to the stored sums of their weeks and
    users, and reports the bursts of the movies it holds anew (see ChangeLog).
    A late rating, however old, so begins, joins or undoes bursts.  A replayed
    batch starts from the sums before it and counts nothing twice.
    """
    by_user = ChangeLog(spark, f"{root.rstrip('/')}/ratings_by_user", "movie_week", BY_USER, compact_every)
    reported = ChangeLog(spark, f"{root.rstrip('/')}/bursts", "movieId", BURSTS, compact_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        changed = ratings_by_user(batch)
        known = by_user.read(before=batch_id)
        if known is not None:
            known = known.join(changed.select("movie_week").distinct(), "movie_week", "left_semi")
            changed = changed.unionByName(known).groupBy("movie_week", "userId").agg(*_added())
        by_user.write(changed, batch_id)
        movies = _counted(batch).select("movieId").distinct()
        own = by_user.read(before=batch_id + 1)
        if known is not None:
            # Before, there was nothing but this batch.
            own = own.withColumn("movieId", F.col("movie_week.movieId")) \
                .join(movies, "movieId", "left_semi").drop("movieId")
        reported.write(movies.join(find_bursts(own, min_users, factor), "movieId", "left"), batch_id)

    run(source.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/rating_bursts"), available_now)
    found = reported.read()
    return (empty_table(spark, BURSTS) if found is None else found).where(F.col("first_week").isNotNull())
