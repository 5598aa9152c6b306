"""Rating statistics per movie and the gold table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import nan_to_null, round_rating

GOLD_COLUMNS = ("movieId", "title", "year", "genres", "average_rating", "num_ratings")


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that can count: a non-null id; NaN ratings turned into null."""
    return ratings.where(F.col("movieId").isNotNull()).select(
        "movieId", nan_to_null("rating").alias("rating"))


def counted_ratings_at(ratings: DataFrame) -> DataFrame:
    """counted_ratings with the time of each."""
    return ratings.where(F.col("movieId").isNotNull()).select(
        "movieId", "timestamp", nan_to_null("rating").alias("rating"))


def sum_columns() -> list[Column]:
    """Aggregates of `rating`: rating_sum, rating_rest and num_ratings.

    Whole and decimal sums do not depend on the order of the rows, so a
    rebuild, a merge and a stream over the same ratings agree to the last
    digit.  Ratings in steps of 1/1024, as stars are, are summed as whole
    numbers, which is fast; others of usual size as decimals with 18 places.
    Very large, infinite and very small ones, which would lose digits there,
    are summed as doubles.
    """
    steps = F.col("rating") * 1024
    whole = (F.abs("rating") < 1e4) & (steps == F.floor(steps))
    usual = F.abs("rating").between(0.01, 1e9)
    total = F.coalesce(F.sum(F.when(whole, steps.cast("long"))), F.lit(0)).cast("decimal(20,0)") \
        * F.lit(Decimal(1) / 1024)
    other = F.sum(F.when(usual & ~whole, F.col("rating").cast("decimal(28,18)")))
    return [(total.cast("decimal(38,18)") + F.coalesce(other, F.lit(0))).cast("decimal(38,18)").alias("rating_sum"),
            F.sum(F.when(~usual & ~whole, F.col("rating"))).alias("rating_rest"),
            F.count("rating").alias("num_ratings")]


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per movieId: sums and count of non-null, non-NaN ratings.

    Sums and counts merge by addition, which is what incremental and streaming
    maintenance of the gold table relies on.  The aggregation is partial
    (map-side) first, so a movie holding a large share of all ratings costs
    one row per task in the shuffle.
    """
    return counted_ratings(ratings).groupBy("movieId").agg(*sum_columns())


def _mean() -> Column:
    """The mean of summed ratings; null where none counts."""
    total = F.coalesce(F.col("rating_sum").cast("double"), F.lit(0.0)) \
        + F.coalesce("rating_rest", F.lit(0.0))
    return F.when(F.col("num_ratings") > 0, total / F.col("num_ratings"))


def summary_from_sums(sums: DataFrame, *keep: str) -> DataFrame:
    """Rating sums to (movieId, average_rating, num_ratings), after the columns of `keep`."""
    return sums.select(*keep, "movieId", _mean().alias("average_rating"),
                       F.col("num_ratings").cast("bigint").alias("num_ratings"))


def without_resends(ratings: DataFrame) -> DataFrame:
    """Each rating once: rows that agree in user, movie, rating and time are resends."""
    return ratings.select("userId", "movieId", "rating", "timestamp").distinct()


def genre_ratings_by_month(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """month, genre, num_ratings, average_rating: how many ratings a genre got and their mean.

    A rating counts once for each distinct genre that any catalog row of its
    movie lists.  month is the first day of the rating's calendar month (UTC).
    Ratings are summed per movie and month before they meet the genres, so a
    movie with very many ratings brings one row for each month.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    monthly = ratings.where(F.col("movieId").isNotNull()).select(
        "movieId", F.trunc(day, "month").alias("month"), nan_to_null("rating").alias("rating")) \
        .where(F.col("rating").isNotNull()).groupBy("movieId", "month").agg(*sum_columns())
    genres = movies.select("movieId", F.explode("genres").alias("genre")).distinct()
    sums = monthly.join(genres, "movieId").groupBy("month", "genre").agg(
        *[F.sum(c).alias(c) for c in ("rating_sum", "rating_rest", "num_ratings")])
    return sums.select("month", "genre", "num_ratings", _mean().alias("average_rating"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Unrounded mean and count per non-null movieId of the rating log."""
    return summary_from_sums(rating_sums(ratings))


def join_movie_ratings(movies: DataFrame, summary: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of catalog rows with their summary on movieId.

    Unrated catalog rows and orphan ratings drop out; a catalog id listed
    twice gets the summary twice.  Spark picks the join strategy from the
    sizes it sees at run time; nothing is forced to broadcast.  `keep` names
    more columns of the summary to return.
    """
    return movies.join(summary, "movieId", "inner").select(*GOLD_COLUMNS, *keep)


def filter_min_ratings(summary: DataFrame,
                      min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD) -> DataFrame:
    """Keep movies with strictly more than `min_ratings` counted ratings."""
    return summary.where(F.col("num_ratings") > min_ratings)


def gold_from_summary(movies: DataFrame, summary: DataFrame,
                      min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter the summary to num_ratings > min_ratings, join, round the mean.

    The count filter runs on the aggregated side before the join.
    """
    kept = filter_min_ratings(summary, min_ratings)
    return join_movie_ratings(movies, kept, keep).withColumn(
        "average_rating", round_rating("average_rating"))


def movie_analytics(movies: DataFrame, ratings: DataFrame,
                    min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD) -> DataFrame:
    """The gold table: catalog rows of movies with more than `min_ratings`
    counted ratings, with the mean rounded to two decimals and the count."""
    return gold_from_summary(movies, rating_summary(ratings), min_ratings)


def highly_rated(average: Column, count: Column, min_average: float = schemas.RECOMMEND_MIN_AVERAGE,
                 min_ratings: int = schemas.RECOMMEND_MIN_RATINGS) -> Column:
    """Whether a movie with this rounded mean and count is in the recommendation pool."""
    return (average > min_average) & (count > min_ratings)


def filter_highly_rated(gold: DataFrame,
                        min_average: float = schemas.RECOMMEND_MIN_AVERAGE,
                        min_ratings: int = schemas.RECOMMEND_MIN_RATINGS) -> DataFrame:
    """The recommendation pool: stored (rounded) mean > 4.0 and count > 50."""
    return gold.where(highly_rated(F.col("average_rating"), F.col("num_ratings"), min_average, min_ratings))


def analytics_row_count(gold: DataFrame) -> DataFrame:
    """One row, num_rows: the number of gold rows."""
    return gold.agg(F.count(F.lit(1)).alias("num_rows"))
