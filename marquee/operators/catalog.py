"""Catalog cleaning, genre lists, genre vocabulary and genre counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import (
    cast_movie_id,
    extract_year,
    lower_genre,
    split_genres,
    strip_title,
    try_movie_id,
)
from marquee.operators.numbering import number_within

REQUIRED_CATALOG_COLUMNS = ("movieId", "title", "genres")


def clean_movies(raw: DataFrame) -> DataFrame:
    """One typed record per raw catalog row: movieId, title, year, genres.

    A narrow, row-by-row projection; repeated rows are kept.  A null title or
    genres text is read as empty text.  An id that is not integer text fails
    the job when the row is computed.
    """
    title = F.coalesce(F.col("title"), F.lit(""))
    return raw.select(
        cast_movie_id("movieId").alias("movieId"),
        strip_title(title).alias("title"),
        extract_year(title).alias("year"),
        split_genres("genres").alias("genres"),
    )


def invalid_movie_ids(raw: DataFrame) -> DataFrame:
    """Raw rows whose id is not integer text (reads only the id column)."""
    return raw.select("movieId").where(try_movie_id("movieId").isNull())


def catalog_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """movieId and change ('added', 'removed' or 'changed') of each movie whose cleaned rows differ.

    Repeated rows count, their order does not.  Both catalogs are aggregated
    together by their rows, so an id with very many rows is counted in parts.
    """
    rows = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    same = rows.groupBy("movieId", "title", "year", "genres").agg(
        F.sum("side").alias("more"), F.max(F.col("side") < 0).alias("before"), F.max(F.col("side") > 0).alias("after"))
    return same.groupBy("movieId").agg(F.max(F.col("more") != 0).alias("differs"), F.max("before").alias("before"),
                                       F.max("after").alias("after")).where("differs") \
        .select("movieId", F.when(~F.col("before"), "added").when(~F.col("after"), "removed").otherwise("changed")
                .alias("change"))


def split_title_year(raw: DataFrame) -> DataFrame:
    """raw_title as stored, next to the cleaned title and the release year."""
    title = F.coalesce(F.col("title"), F.lit(""))
    return raw.select(F.col("title").alias("raw_title"),
                      strip_title(title).alias("title"),
                      extract_year(title).alias("year"))


def movie_id_title_year(movies: DataFrame) -> DataFrame:
    """The export projection of the cleaned catalog."""
    return movies.select("movieId", "title", "year")


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per genre element: movieId, title, year, genre, pos (0-based)."""
    return movies.select("movieId", "title", "year",
                         F.posexplode("genres").alias("pos", "genre")) \
        .select("movieId", "title", "year", "genre", F.col("pos").cast("int").alias("pos"))


def _genre_tokens(raw: DataFrame) -> DataFrame:
    return raw.select(F.explode(split_genres("genres")).alias("genre"))


def drop_placeholder_genre(genres: DataFrame, column: str = "genre") -> DataFrame:
    """Drop rows whose genre is exactly the placeholder '(no genres listed)'."""
    return genres.where(F.col(column) != schemas.NO_GENRES)


def filter_genre(entries: DataFrame, genre: str, column: str = "genre") -> DataFrame:
    """Entries whose genre matches `genre` after lower-casing both; no trimming."""
    return entries.where(lower_genre(column) == lower_genre(F.lit(genre)))


def unique_genres(raw: DataFrame) -> DataFrame:
    """Distinct genre tokens, exact comparison, without the placeholder.

    position is the 1-based place in ascending code-point order.  Reads only
    the genres column and aggregates map-side before the shuffle.
    """
    vocabulary = drop_placeholder_genre(_genre_tokens(raw)).distinct()
    return number_within(vocabulary, [], [F.col("genre").asc()], name="position",
                         bucket=F.substring("genre", 1, 2)).select("genre", "position")


def _genre_entries(movies: DataFrame) -> DataFrame:
    """The genre column of every entry, with the id check of the catalog.

    The filter keeps the id in the plan, so a bad id fails this job as well
    instead of being pruned with its column.
    """
    if "movieId" in movies.columns:
        movies = movies.where(F.col("movieId").isNotNull())
    return movies.select(F.explode("genres").alias("genre"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Entries per exact genre token; placeholder, '' and repeats counted."""
    return (_genre_entries(movies)
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("num_movies")))


def rank_top_genres(counts: DataFrame, k: int = schemas.TOP_GENRES) -> DataFrame:
    """The k largest counts with rank 1..k; ties go to the earlier genre."""
    w = Window.orderBy(F.col("num_movies").desc(), F.col("genre").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("genre", "num_movies", "rank"))


def sort_counts_ascending(top: DataFrame) -> DataFrame:
    """Top genres in chart order: ascending count, i.e. descending rank."""
    return top.orderBy(F.col("num_movies").asc(), F.col("rank").desc())


def genre_distribution(movies: DataFrame, k: int = schemas.TOP_GENRES) -> DataFrame:
    """The table behind the genre chart: top k genres with counts and rank."""
    return rank_top_genres(genre_counts(movies), k)


def approx_top_genres(movies: DataFrame, k: int = schemas.TOP_GENRES,
                      max_items_tracked: int = 65536) -> DataFrame:
    """Top k genres, chosen by a mergeable frequent-items sketch.

    Each task folds its rows into a sketch of at most `max_items_tracked`
    counters, so memory stays bounded however many distinct tokens the
    catalog holds.  The sketch only names the candidates; their entries are
    then counted exactly, as a long tail of rare tokens shifts its counts.
    """
    # More than k candidates, so that near ties are decided by exact counts.
    wanted = max(k * 10, 100)
    entries = _genre_entries(movies)
    sketch = entries.agg(F.call_function("approx_top_k", F.col("genre"), F.lit(wanted),
                                         F.lit(max_items_tracked)).alias("top"))
    candidates = F.broadcast(sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("genre")))
    counts = entries.join(candidates, "genre", "left_semi").groupBy("genre").agg(
        F.count(F.lit(1)).alias("num_movies"))
    return rank_top_genres(counts, k)
