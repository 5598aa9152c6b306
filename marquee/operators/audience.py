"""How many different users each genre reaches, from stored monthly summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import nan_to_null

# 2^13 registers: a standard error of about 1.2 %, in 8 KB for each large summary.
PRECISION = 13


def audience_summaries(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(month, genre, users): a mergeable sketch of the users who rated a movie of the genre in the month.

    Ratings count as in genre_ratings_by_month.  Users are summed up by movie
    and month before they meet the genres, so a movie with very many ratings
    brings one row for each month.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    monthly = ratings.where(F.col("movieId").isNotNull() & nan_to_null("rating").isNotNull()) \
        .groupBy("movieId", F.trunc(day, "month").alias("month")).agg(F.hll_sketch_agg("userId", PRECISION).alias("users"))
    genres = movies.select("movieId", F.explode("genres").alias("genre")).distinct()
    return monthly.join(genres, "movieId").groupBy("month", "genre").agg(F.hll_union_agg("users").alias("users"))


def audience_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """(genre, num_users): different users of each genre in the months from `first` to `last`."""
    return summaries.where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last))) \
        .groupBy("genre").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("num_users"))


def audience_by_period(summaries: DataFrame) -> DataFrame:
    """(month, genre, num_users, num_users_12_months) for each summary; the last includes the eleven months before."""
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy("genre").orderBy(number).rangeBetween(-11, 0)
    return summaries.select("month", "genre", F.hll_sketch_estimate("users").alias("num_users"),
                            F.hll_sketch_estimate(F.hll_union_agg("users").over(year)).alias("num_users_12_months"))
