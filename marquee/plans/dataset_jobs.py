"""One entry function per job, each taking (spark, base_dir).

`base_dir` is a folder holding the raw tables as Parquet: raw_movies,
raw_ratings and query_requests (see marquee.sources.tables).  Every function
returns a DataFrame over the whole tables.  Jobs that write files do so in a
fresh folder under the session's checkpoint folder (spark.checkpoint.dir),
which on a cluster is shared storage.  Jobs whose results others read, or that
go on where they stopped, take that folder as `root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import (audience, catalog, duplicate_films, lookups, misspelt_titles, personal_picks,
                               pool_periods, rating_checks, ratings, similar_movies as similarity,
                               trusted_ratings as trust)
from marquee.plans import erasure, layers, merge, publishing, service
from marquee.session import stored, work_folder
from marquee.sources import files, tables
from marquee.streaming import bursts_stream, catalog_stream, ratings_stream, requests_stream, sessions_stream
from marquee.streaming.sources import stream_parquet_table

# Arguments of the lookups when run as dataset jobs.
SAMPLE_GENRE = "drama"
SAMPLE_TOP_N = 25
SAMPLE_RECOMMEND_GENRE = "comedy"
SEED = 42
# Ratings made before this instant (2020-01-01 00:00 UTC) build the first
# gold version; later ones are merged into it.
MERGE_CUTOFF = 1577836800
# Ratings made before this instant (2025-01-01 00:00 UTC) teach the rating
# model; later ones test its predictions.
KNOWN_UNTIL = 1735689600


def _movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.clean_movies(tables.raw_movies(spark, base_dir))


def _gold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.movie_analytics(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir))


# Catalog --------------------------------------------------------------------

def clean_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed record (id, title, year, genre list) per raw catalog row."""
    return _movies(spark, base_dir)


def split_title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw title next to the cleaned title and the release year."""
    return catalog.split_title_year(tables.raw_movies(spark, base_dir))


def explode_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per genre element of each cleaned catalog row, with its position."""
    return catalog.explode_genres(_movies(spark, base_dir))


def unique_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The genre vocabulary, also written as sorted text, one value per line."""
    vocabulary = stored(catalog.unique_genres(tables.raw_movies(spark, base_dir)), "vocabulary_table")
    files.write_sorted_text(vocabulary, "genre",
                            work_folder(spark, "vocabulary") + "/unique_genres.txt")
    return vocabulary


def genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per exact genre token (placeholder and '' included)."""
    return catalog.genre_counts(_movies(spark, base_dir))


def genre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-ten genre table, written in chart order; no rows and no report
    for a missing or empty catalog."""
    raw = tables.stored_table(spark, base_dir, "raw_movies")
    if raw is None or raw.isEmpty():
        return files.empty_table(spark, "genre string, num_movies bigint, rank int")
    table = catalog.genre_distribution(_movies(spark, base_dir))
    return layers.write_report_table(spark, table, work_folder(spark, "reports")
                                     + "/genre_distribution.csv")


def approx_top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten genre tokens from a mergeable frequent-items sketch."""
    return catalog.approx_top_genres(_movies(spark, base_dir))


def ingest_catalog(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Raw catalog to the processed layer; returns the cleaned rows."""
    root = root or work_folder(spark, "ingest_catalog")
    return layers.ingest_catalog(spark, tables.stored_table(spark, base_dir, "raw_movies"), root)


def movie_id_title_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id-title-year export, written as CSV and read back."""
    path = work_folder(spark, "movie_id_title_year") + "/movie_id_title_year.csv"
    files.write_csv(catalog.movie_id_title_year(_movies(spark, base_dir)), path,
                    ["movieId", "title", "year"])
    return files.scan_id_title_year_csv(spark, path)


def catalog_json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalog written as JSON records and read back typed."""
    path = work_folder(spark, "catalog_json") + "/movies_cleaned.json"
    files.write_json(_movies(spark, base_dir), path)
    return files.scan_movies_json(spark, path)


def genre_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw the top-ten genre chart as SVG; returns its table and file path."""
    table = catalog.genre_distribution(_movies(spark, base_dir))
    path = work_folder(spark, "reports") + "/figures/genre_distribution.svg"
    layers.write_report_chart(spark, table, path)
    return table.withColumn("chart_path", F.lit(path))


def match_duplicate_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """One film id for all catalog ids of the same film."""
    return duplicate_films.match_duplicate_movies(_movies(spark, base_dir))


def match_misspelt_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of titles of one year that differ by one or two edits."""
    return misspelt_titles.match_misspelt_titles(_movies(spark, base_dir))


# Ratings and gold -------------------------------------------------------------

def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean and count of counted ratings per movie id."""
    return ratings.rating_summary(tables.raw_ratings(spark, base_dir))


def join_movie_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows with their rating summary, before filtering or rounding."""
    return ratings.join_movie_ratings(
        _movies(spark, base_dir), ratings.rating_summary(tables.raw_ratings(spark, base_dir)))


def movie_analytics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The gold job: the cleaned catalog is stored in the processed layer,
    then read back with its declared types, joined with the rating
    summaries, and written as Parquet and CSV; returns the stored gold."""
    root = root or work_folder(spark, "gold")
    files.write_parquet(_movies(spark, base_dir), layers.Layout(root).movies)
    gold, _ = layers.build_gold(spark, root, tables.raw_ratings(spark, base_dir))
    return gold


def rating_log_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The gold job with every resent rating counted once; returns the stored gold."""
    root = root or work_folder(spark, "gold_dedup")
    files.write_parquet(_movies(spark, base_dir), layers.Layout(root).movies)
    gold, _ = layers.build_gold(spark, root, ratings.without_resends(tables.raw_ratings(spark, base_dir)))
    return gold


def genre_ratings_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and mean of ratings per genre and calendar month."""
    return ratings.genre_ratings_by_month(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir))


def filter_highly_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The recommendation pool: gold rows with mean > 4.0 and count > 50."""
    return ratings.filter_highly_rated(_gold(spark, base_dir))


def analytics_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the gold table as the gold job stores it."""
    return ratings.analytics_row_count(movie_analytics(spark, base_dir))


def gold_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gold table written as CSV (lists as text) and read back typed."""
    path = work_folder(spark, "gold_csv") + "/movie_analytics.csv"
    files.write_analytics_csv(_gold(spark, base_dir), path)
    return files.scan_analytics_csv(spark, path)


def build_all_layers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Raw catalog -> processed layer -> gold -> genre report; returns gold."""
    root = root or work_folder(spark, "layers")
    gold, _ = layers.build_all_layers(spark, tables.stored_table(spark, base_dir, "raw_movies"),
                                      tables.raw_ratings(spark, base_dir), root)
    return gold


def merge_new_ratings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Gold from ratings before the cutoff, then the later ones merged in.

    The merge is run twice; the second run finds its batch in the ledger
    and changes nothing.
    """
    store = merge.GoldStore(spark, root or work_folder(spark, "gold_store"))
    movies = _movies(spark, base_dir)
    all_ratings = tables.raw_ratings(spark, base_dir)
    store.apply(movies, all_ratings.where(F.col("timestamp") < MERGE_CUTOFF), "before-cutoff")
    later = all_ratings.where(F.col("timestamp") >= MERGE_CUTOFF)
    store.apply(movies, later, f"from-{MERGE_CUTOFF}")
    store.apply(movies, later, f"from-{MERGE_CUTOFF}")
    return store.gold()


def erase_users(spark: SparkSession, base_dir: str, root: str | None = None, user_ids: DataFrame | None = None
                ) -> DataFrame:
    """Gold after the users of `user_ids` are erased from the stored ratings; by default every twentieth user id."""
    log = tables.raw_ratings(spark, base_dir)
    store = erasure.RatingStore(spark, root or work_folder(spark, "rating_store"))
    store.create(_movies(spark, base_dir), log)
    store.erase(log.select("userId").where(F.col("userId") % 20 == 0) if user_ids is None else user_ids)
    return store.gold()


def validate_rating_log(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The rating log divided into accepted rows and rows with reasons against them; returns the latter.

    One pass writes both, as the folders accepted=true and accepted=false of
    one Parquet table.
    """
    path = (root or work_folder(spark, "checked_ratings")) + "/ratings.parquet"
    checked = rating_checks.check_ratings(tables.raw_ratings(spark, base_dir), _movies(spark, base_dir))
    checked.withColumn("accepted", F.size("reasons") == 0).write.mode("overwrite").partitionBy("accepted").parquet(path)
    return spark.read.schema(checked.schema.add("accepted", "boolean")).parquet(path) \
        .where(~F.col("accepted")).drop("accepted")


def audience_by_period(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Different users of each genre per month and per twelve months, from summaries stored in `root`."""
    path = (root or work_folder(spark, "audience")) + "/users_by_month.parquet"
    files.write_parquet(audience.audience_summaries(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir)), path)
    return audience.audience_by_period(spark.read.parquet(path))


def trusted_ratings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ratings of movies in which users count by how well they agree with the result; writes the users' weights."""
    trusted, weights = trust.trusted_ratings(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir))
    files.write_parquet(weights, (root or work_folder(spark, "trusted_ratings")) + "/user_weights.parquet")
    return trusted


def recommendable_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each catalog movie entered and left the recommendation pool."""
    return pool_periods.recommendable_periods(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir))


def similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movies most often liked by the same users, for every gold movie."""
    log = tables.raw_ratings(spark, base_dir)
    gold = ratings.filter_min_ratings(ratings.rating_summary(log)) \
        .join(_movies(spark, base_dir).select("movieId").distinct(), "movieId", "left_semi").select("movieId")
    return similarity.similar_movies(gold, log)


def recommend_for_every_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten personal recommendations for every user, and predictions for what they rated later."""
    return personal_picks.recommend_for_every_user(_movies(spark, base_dir), tables.raw_ratings(spark, base_dir),
                                                   KNOWN_UNTIL)


# Lookups ------------------------------------------------------------------------

def top_by_genre(spark: SparkSession, base_dir: str, genre: str = SAMPLE_GENRE, top_n: int = SAMPLE_TOP_N
                 ) -> DataFrame:
    """The `top_n` most recent catalog entries of a genre, any case."""
    return lookups.top_by_genre(_movies(spark, base_dir), genre, top_n)


def top_by_every_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recent entries of every genre, any case."""
    return lookups.top_by_every_genre(_movies(spark, base_dir))


def recommend(spark: SparkSession, base_dir: str, genre: str = SAMPLE_RECOMMEND_GENRE) -> DataFrame:
    """One seeded random highly rated title of a genre; any genre if it is empty."""
    return lookups.recommend(_gold(spark, base_dir), genre, SEED)


def recommend_pool_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendation candidates per genre and in the any-genre pool."""
    return lookups.recommend_pool_by_genre(ratings.filter_highly_rated(_gold(spark, base_dir)))


def recommend_every_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """One seeded random highly rated pick per genre and one for any genre."""
    return lookups.recommend_every_genre(_gold(spark, base_dir), SEED)


def top_by_genre_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to every logged most-recent-by-genre request, with statuses."""
    return lookups.top_by_genre_batch(_movies(spark, base_dir),
                                      tables.query_requests(spark, base_dir))


def recommend_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One seeded random pick for every logged recommendation request."""
    return lookups.recommend_batch(_gold(spark, base_dir),
                                   tables.query_requests(spark, base_dir), SEED)


def replay_requests_on_published_gold(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every recommendation request answered from the monthly gold version that was in force when it arrived."""
    return publishing.replay_requests(spark, _movies(spark, base_dir), tables.raw_ratings(spark, base_dir),
                                      tables.query_requests(spark, base_dir),
                                      root or work_folder(spark, "published_gold"), SEED)


def _snapshots(spark: SparkSession, base_dir: str, root: str) -> tuple[str, str]:
    """Write the cleaned catalog and gold once; return their paths."""
    movies_path, gold_path = f"{root}/movies.parquet", f"{root}/gold.parquet"
    files.write_parquet(_movies(spark, base_dir), movies_path)
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    files.write_parquet(ratings.movie_analytics(movies, tables.raw_ratings(spark, base_dir)),
                        gold_path)
    return movies_path, gold_path


def answer_request_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged request answered against stored snapshots; the stored answers."""
    root = work_folder(spark, "answers")
    movies_path, gold_path = _snapshots(spark, base_dir, root)
    return service.answer_request_log(
        spark, spark.read.schema(schemas.MOVIES).parquet(movies_path),
        spark.read.schema(schemas.GOLD).parquet(gold_path),
        tables.query_requests(spark, base_dir), f"{root}/answers.parquet", SEED)


def request_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per endpoint and status, as the request log job answers them.

    Statuses depend only on match and candidate counts, so they are computed
    without ranking or drawing (lookups.request_statuses).
    """
    movies = _movies(spark, base_dir)
    gold = ratings.movie_analytics(movies, tables.raw_ratings(spark, base_dir))
    return lookups.count_request_statuses(
        lookups.request_statuses(movies, gold, tables.query_requests(spark, base_dir)))


# Streams --------------------------------------------------------------------------

def stream_ingest_catalog(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Catalog rows cleaned by a restartable stream; the processed catalog."""
    root = root or work_folder(spark, "stream_catalog")
    source = stream_parquet_table(spark, tables.table_path(base_dir, "raw_movies"),
                                  schemas.RAW_MOVIES)
    movies, _ = catalog_stream.stream_ingest_catalog(spark, source, f"{root}/processed",
                                                     f"{root}/checkpoints")
    return movies


def stream_genre_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Genre counts kept by a restartable stream; the stored counts."""
    root = root or work_folder(spark, "stream_genre_counts")
    source = stream_parquet_table(spark, tables.table_path(base_dir, "raw_movies"),
                                  schemas.RAW_MOVIES)
    return catalog_stream.stream_genre_counts(spark, source, f"{root}/genre_counts",
                                              f"{root}/checkpoints")


def stream_movie_analytics(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Gold kept by a restartable stream over the rating log; the stored gold."""
    root = root or work_folder(spark, "stream_gold")
    movies_path = f"{root}/movies.parquet"
    files.write_parquet(_movies(spark, base_dir), movies_path)
    movies = spark.read.schema(schemas.MOVIES).parquet(movies_path)
    source = stream_parquet_table(spark, tables.table_path(base_dir, "raw_ratings"),
                                  schemas.RAW_RATINGS)
    return ratings_stream.stream_movie_analytics(spark, movies, source, root,
                                                 f"{root}/checkpoints")


def rating_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each user's ratings in sessions, kept by a restartable stream; the stored sessions."""
    root = root or work_folder(spark, "rating_sessions")
    source = stream_parquet_table(spark, tables.table_path(base_dir, "raw_ratings"), schemas.RAW_RATINGS)
    return sessions_stream.stream_rating_sessions(spark, source, root, f"{root}/checkpoints")


def rating_bursts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Weeks in which unusually many users rated a movie, kept by a restartable stream; the stored bursts."""
    root = root or work_folder(spark, "rating_bursts")
    source = stream_parquet_table(spark, tables.table_path(base_dir, "raw_ratings"), schemas.RAW_RATINGS)
    return bursts_stream.stream_rating_bursts(spark, source, root, f"{root}/checkpoints")


def stream_answer_requests(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Requests answered by a restartable stream; the stored answers."""
    root = root or work_folder(spark, "stream_answers")
    movies_path, gold_path = _snapshots(spark, base_dir, root)
    source = stream_parquet_table(spark, tables.table_path(base_dir, "query_requests"),
                                  schemas.QUERY_REQUESTS)
    return requests_stream.stream_answer_requests(spark, movies_path, gold_path, source,
                                                  f"{root}/answers", f"{root}/checkpoints",
                                                  SEED)
