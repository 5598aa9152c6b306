"""Films that the catalog lists under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import single_spaces
from marquee.operators.components import components


def match_duplicate_movies(movies: DataFrame) -> DataFrame:
    """(movieId, film_id, num_ids) for every distinct id of the cleaned catalog.

    Two ids are one film if rows of them have the same year and title; titles
    without a year, and empty ones, match nothing.  Case and the kind and
    number of spaces do not matter.  Matches carry on through any number of
    ids.  film_id is the film's smallest id, num_ids how many it has.

    Each id is compared with the smallest one of its title only, so a title
    that very many ids share costs one row for each of them.
    """
    names = movies.where(F.col("year").isNotNull() & (F.col("title") != "")) \
        .select("movieId", "year", F.lower(single_spaces("title")).alias("name")).distinct()
    first = names.groupBy("year", "name").agg(F.min("movieId").alias("first"), F.count("*").alias("ids")) \
        .where("ids > 1")
    matches = names.join(first, ["year", "name"]).select(F.col("movieId").alias("a"), F.col("first").alias("b"))
    films = components(matches)
    sizes = films.groupBy("component").agg(F.count("*").alias("num_ids"))
    matched = films.join(sizes, "component").select(F.col("id").alias("movieId"), "component", "num_ids")
    return movies.select("movieId").distinct().join(matched, "movieId", "left").select(
        "movieId", F.coalesce("component", "movieId").alias("film_id"), F.coalesce("num_ids", F.lit(1)).alias("num_ids"))
