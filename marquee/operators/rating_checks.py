"""Checks of the raw rating log: which rows can be used, and why others cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.numbering import fold_copies

# Ratings are given in half stars.
SCALE = [n / 2 for n in range(1, 11)]


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every row of the log with `reasons`, the list of what is wrong with it; empty for a sound row.

    In this order: no_movie (no movieId), unknown_movie (not in the cleaned
    catalog), no_rating (null or NaN), off_scale (not from 0.5 to 5.0 in half
    steps) and repeated (an equal row is already counted).  Of equal rows one
    is not `repeated`, whatever their order.

    Equal rows are counted before anything else, map-side first, so a row sent
    very many times is neither gathered nor looked up more than once.
    """
    known = movies.select(F.col("movieId").alias("known")).distinct()
    rows = fold_copies(ratings.select("userId", "movieId", "rating", "timestamp")) \
        .join(known, F.col("movieId") == F.col("known"), "left") \
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
    missing = F.col("rating").isNull() | F.isnan("rating")
    reason = lambda name, wrong: F.when(wrong, F.lit(name))
    return rows.select("userId", "movieId", "rating", "timestamp", F.array_compact(F.array(
        reason("no_movie", F.col("movieId").isNull()),
        reason("unknown_movie", F.col("movieId").isNotNull() & F.col("known").isNull()),
        reason("no_rating", missing),
        reason("off_scale", ~missing & ~F.col("rating").isin(SCALE)),
        reason("repeated", (F.col("_chunk") > 0) | (F.col("copy") > 1)))).alias("reasons"))
