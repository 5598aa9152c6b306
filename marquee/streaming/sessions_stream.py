"""Sittings in which users rate, kept while ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.files import empty_table
from marquee.streaming.changelog import ChangeLog
from marquee.streaming.sources import run

# Seconds between two ratings of one session, at most.
GAP = 86400
# Times in seconds; `movies` lists the distinct ids, so that sessions can still be joined.
STORED = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("num_ratings", T.LongType()), T.StructField("movies", T.ArrayType(T.LongType()))])


def session_parts(ratings: DataFrame, gap: int = GAP) -> DataFrame:
    """Ratings of one user in the same `gap` seconds of the clock as one row: they are always in one session.

    A user with very many ratings is added up in each task first, and brings
    one row for each such period.
    """
    return ratings.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy("userId", F.floor(F.col("timestamp") / gap).alias("period")) \
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
             F.count("*").alias("num_ratings"), F.collect_set("movieId").alias("movies")).drop("period")


def join_parts(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """Whole sessions from parts of them: those at most `gap` seconds apart, or overlapping, become one."""
    by_time = Window.partitionBy("userId").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return parts.withColumn("begins", (before.isNull() | (F.col("first") - before > gap)).cast("int")) \
        .withColumn("session", F.sum("begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("userId", "session") \
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("num_ratings").alias("num_ratings"),
             F.array_distinct(F.flatten(F.collect_list("movies"))).alias("movies")).drop("session")


def stream_rating_sessions(spark: SparkSession, source: DataFrame, root: str, checkpoint_root: str, gap: int = GAP,
                           available_now: bool = True, compact_every: int = 16) -> DataFrame:
    """Keep every user's sessions current as ratings stream in; returns the stored sessions.

    Each micro-batch joins its ratings with the stored sessions of the users
    it holds, and stores these users' sessions anew (see ChangeLog).  A late
    rating, however old, so extends a session, begins one or joins two.  A
    replayed batch starts from the sessions before it and counts nothing
    twice.  Ratings without a user or time belong to no session.
    """
    log = ChangeLog(spark, f"{root.rstrip('/')}/sessions", "userId", STORED, compact_every)

    def update(batch: DataFrame, batch_id: int) -> None:
        parts = session_parts(batch, gap)
        known = log.read(before=batch_id)
        if known is not None:
            parts = parts.unionByName(known.join(parts.select("userId").distinct(), "userId", "left_semi"))
        log.write(join_parts(parts, gap), batch_id)

    run(source.writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/rating_sessions"), available_now)
    found = log.read()
    if found is None:
        found = empty_table(spark, STORED)
    return found.select("userId", F.timestamp_seconds("first").alias("started_at"),
                        F.timestamp_seconds("last").alias("ended_at"), "num_ratings",
                        F.size("movies").cast("long").alias("num_movies"))
