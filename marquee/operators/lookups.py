"""The two lookups of the catalog service, for one request or a table of them.

* most recent titles of a genre (ratings play no part);
* one random highly rated title, optionally of a genre.

Most-recent lookups share one ranking: the batch form ranks each requested
genre once and hands every request its slice.  Random picks are seeded so
that a seed and the same inputs give the same picks on any cluster: batch
draws pick a numbered position per request; single and per-genre draws take
the smallest exponential race key per genre.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import format_genre_list, lower_genre, parse_top_n
from marquee.operators.catalog import explode_genres, filter_genre
from marquee.operators.numbering import number_for_draws, number_within
from marquee.operators.ratings import filter_highly_rated


def recent_order() -> list[Column]:
    """Most recent first; null years last; then id, title and the element."""
    return [F.col("year").desc_nulls_last(), F.col("movieId").asc(),
            F.col("title").asc(), F.col("genre").asc()]


def recent_bucket() -> Column:
    """Release years, the latest first, divided by ranges of ids: in the order of recent_order."""
    return F.struct(F.coalesce(-F.col("year").cast("long"), F.lit(1 << 32)).alias("age"),
                    F.floor(F.col("movieId") / 4096).alias("ids"))


# Positions of a request's answers that are listed together.
ANSWER_CHUNK = 1024

# Columns that tell recommendation candidates apart, used to number them.
DRAW_COLUMNS = ("movieId", "title", "year", "genre", "pos", "average_rating",
                "num_ratings", "genres_text")


TOP_COLUMNS = ("rank", "movieId", "title", "year", "genre")
BATCH_TOP_COLUMNS = ("request_id", "status", "rank", "movieId", "title", "year", "genre")
BATCH_RECOMMEND_COLUMNS = ("request_id", "status", "movieId", "title", "year", "genre",
                           "average_rating", "num_ratings")
ANSWER_COLUMNS = ("request_id", "endpoint", "status", "rank", "movieId", "title", "year",
                  "genre", "average_rating", "num_ratings")

OK, INVALID, NO_DATA, NO_MATCH = "ok", "invalid", "no_data", "no_match"


def genre_candidates(movies: DataFrame) -> DataFrame:
    """One row per genre element, with genre_key, its lower-cased form."""
    return explode_genres(movies).withColumn("genre_key", lower_genre("genre"))


def _typed_null(name: str, data_type) -> Column:
    return F.lit(None).cast(data_type).alias(name)


# --------------------------------------------------------------------------
# Most recent titles of a genre
# --------------------------------------------------------------------------

def top_by_genre(movies: DataFrame, genre: str, top_n: int = schemas.DEFAULT_TOP_N
                 ) -> DataFrame:
    """The `top_n` most recent catalog entries whose genre element matches.

    Matching lower-cases both sides and trims nothing.  top_n 0 keeps none;
    a negative top_n keeps all but the last |top_n| (this one case counts the
    matches first).  Raises ValueError for a null or empty genre.
    """
    if genre is None or genre == "":
        raise ValueError("a non-empty genre is required")
    matches = filter_genre(explode_genres(movies), genre)
    return head_n(matches, recent_order(), int(top_n), bucket=recent_bucket()).select(*TOP_COLUMNS)


def head_n(df: DataFrame, order: list[Column], n: int, name: str = "rank",
           bucket: Column | None = None) -> DataFrame:
    """The first n rows in `order`, numbered 1..; a negative n drops the last |n|.

    A negative n counts the rows first (one action).  For `bucket` see
    number_within.
    """
    keep = n if n >= 0 else max(df.count() + n, 0)
    return number_within(df, [], order, name=name, bound=keep, bucket=bucket)


def top_by_every_genre(movies: DataFrame, top_n: int = schemas.DEFAULT_TOP_N) -> DataFrame:
    """The `top_n` most recent entries for every lower-cased genre but ''.

    Only the latest years that can hold a genre's first top_n are shuffled,
    so a popular genre is cheap.
    """
    cands = genre_candidates(movies).where(F.col("genre_key") != "")
    return number_within(cands, ["genre_key"], recent_order(), bound=top_n,
                         bucket=recent_bucket()).select(
        "genre_key", "rank", "movieId", "title", "year", "genre")


def parse_top_requests(requests: DataFrame) -> DataFrame:
    """top_by_genre requests with a parsed top_n and the 'invalid' status.

    Checked in order: top_n must be integer text (null means 10), then the
    genre must be present and non-empty.
    """
    top_n = parse_top_n("top_n", schemas.DEFAULT_TOP_N)
    invalid = top_n.isNull() | F.col("genre").isNull() | (F.col("genre") == "")
    return requests.where(F.col("endpoint") == "top_by_genre").select(
        "request_id",
        F.when(~invalid, lower_genre("genre")).alias("genre_key"),
        top_n.alias("top_n"),
        F.when(invalid, F.lit(INVALID)).alias("status"))


def _top_statuses(movies: DataFrame, parsed: DataFrame, catalog_empty: bool
                  ) -> tuple[DataFrame, DataFrame]:
    """(statuses with _keep, candidates of the requested genres)."""
    valid_keys = parsed.where(F.col("status").isNull()).select("genre_key").distinct()
    cands = genre_candidates(movies).join(valid_keys, "genre_key", "left_semi")
    counts = cands.groupBy("genre_key").agg(F.count(F.lit(1)).alias("_matches"))
    n = F.coalesce(F.col("_matches"), F.lit(0))
    keep = F.when(F.col("top_n") >= 0, F.least(F.col("top_n"), n)) \
        .otherwise(F.greatest(n + F.col("top_n"), F.lit(0)))
    status = (F.when(F.col("status").isNotNull(), F.col("status"))
              .when(F.lit(catalog_empty), F.lit(NO_DATA))
              .when(n == 0, F.lit(NO_MATCH))
              .otherwise(F.lit(OK)))
    statuses = parsed.join(counts, "genre_key", "left").select(
        "request_id", "genre_key", status.alias("status"),
        F.when(status == OK, keep).otherwise(F.lit(0)).cast("bigint").alias("_keep"))
    return statuses, cands


def _answer_top_requests(movies: DataFrame, parsed: DataFrame, catalog_empty: bool
                         ) -> DataFrame:
    """Answer rows of parsed top_by_genre requests."""
    statuses, cands = _top_statuses(movies, parsed, catalog_empty)

    # Each genre is ranked as far as its requests ask.
    needed = statuses.groupBy("genre_key").agg(F.max("_keep").alias("_most"))
    ranked = number_within(cands.join(needed, "genre_key"), ["genre_key"], recent_order(),
                           bound="_most", bucket=recent_bucket()).drop("_most")

    # One row per (request, kept position), joined on (genre_key, rank): the
    # join emits exactly the answer rows, never all pairs of a genre.  The
    # positions are listed in chunks, so no request needs a long array.
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_keep"), F.lit(ANSWER_CHUNK).cast("long")))
    wanted = statuses.where(F.col("_keep") > 0) \
        .select("request_id", "genre_key", "status", "_keep", first.alias("_from")) \
        .select("request_id", "genre_key", "status", F.explode(F.sequence(
            F.col("_from").cast("int"),
            F.least(F.col("_keep"), F.col("_from") + ANSWER_CHUNK - 1).cast("int"))).alias("rank"))
    found = wanted.join(ranked, ["genre_key", "rank"], "inner").select(*BATCH_TOP_COLUMNS)
    empty = statuses.where(F.col("_keep") == 0).select(
        "request_id", "status", _typed_null("rank", "int"), _typed_null("movieId", "bigint"),
        _typed_null("title", "string"), _typed_null("year", "int"),
        _typed_null("genre", "string"))
    return found.unionByName(empty)


def top_by_genre_batch(movies: DataFrame, requests: DataFrame,
                       catalog_empty: bool | None = None) -> DataFrame:
    """Answer every top_by_genre request of a request table.

    Statuses: invalid (bad top_n, missing or empty genre), no_data (empty
    catalog), no_match, ok.  Kept entries give one row each with their rank;
    a request without entries gives one row with null rank and movie columns.
    Runs one small action: whether the catalog is empty (unless the caller
    says).
    """
    if catalog_empty is None:
        catalog_empty = movies.isEmpty()
    return _answer_top_requests(movies, parse_top_requests(requests), catalog_empty)


# --------------------------------------------------------------------------
# Random highly rated title
# --------------------------------------------------------------------------

def recommend_candidates(pool: DataFrame, *keep: str) -> DataFrame:
    """Candidates of every possible draw, keyed by genre_key.

    Each genre element of a pool row is one candidate under its lower-cased
    key ('' is never a key); each pool row is also one candidate under the
    null key, the "any genre" draw.  One explode of each pool row produces
    both kinds, so the pool is read once.
    `keep` names more columns of the pool to return.
    """
    elements = F.concat(
        F.transform("genres", lambda g, i: F.struct(g.alias("genre"), i.alias("pos"))),
        F.array(F.struct(F.lit(None).cast("string").alias("genre"),
                         F.lit(None).cast("int").alias("pos"))))
    exploded = pool.select(
        *keep, "movieId", "title", "year", "average_rating", "num_ratings",
        format_genre_list("genres").alias("genres_text"),
        F.explode(elements).alias("e"))
    return exploded.select(
        *keep, "movieId", "title", "year", "average_rating", "num_ratings", "genres_text",
        F.col("e.pos").alias("pos"), F.col("e.genre").alias("genre"),
        lower_genre("e.genre").alias("genre_key")) \
        .where(F.col("genre_key").isNull() | (F.col("genre_key") != ""))


def recommend_pool_by_genre(pool: DataFrame) -> DataFrame:
    """Candidates per lower-cased genre, plus the any-genre pool (null key).

    The any-genre row is a global count, so it is there (with 0) even when
    the pool is empty.
    """
    by_genre = recommend_candidates(pool).where(F.col("genre_key").isNotNull()) \
        .groupBy("genre_key").agg(F.count(F.lit(1)).alias("num_candidates"))
    any_genre = pool.agg(F.count(F.lit(1)).alias("num_candidates")).select(
        _typed_null("genre_key", "string"), "num_candidates")
    return by_genre.unionByName(any_genre)


def _draw(keys: DataFrame, key_col: str, salt: Column, pool: DataFrame, seed: int,
          *within: str) -> DataFrame:
    """For each row of `keys`, one candidate drawn uniformly from its key.

    Candidates of a key are numbered 1..n (number_for_draws: a fixed order
    that depends only on their values); the draw is position
    pmod(xxhash64(seed, salt), n) + 1, so it depends only on the seed, the
    salt and the candidates, not on partitioning.  The pick is an equi-join
    on (key, position), never a pairing of rows with whole pools.  Rows whose
    key has no candidate get null columns.  `within` names columns of `keys`,
    which the pool has with `_of_` before the name: a row only draws from
    candidates that agree with it there.
    """
    theirs = [f"_of_{c}" for c in within]
    cands = recommend_candidates(pool, *theirs)
    numbered, sizes = number_for_draws(cands, [*theirs, "genre_key"], DRAW_COLUMNS, name="_pick")

    def matching(left: DataFrame, right: DataFrame) -> Column:
        cond = left[key_col].eqNullSafe(right["genre_key"])
        for c, of in zip(within, theirs):
            cond = cond & (left[c] == right[of])
        return cond

    with_n = keys.join(sizes, matching(keys, sizes), "left") \
        .drop(sizes["genre_key"], *[sizes[c] for c in theirs])
    picks = with_n.withColumn(
        "_pick", F.when(F.col("_n") > 0,
                        F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), salt), F.col("_n")) + 1))
    cond = matching(picks, numbered) & (picks["_pick"] == numbered["_pick"])
    return picks.join(numbered, cond, "left").drop(
        numbered["genre_key"], numbered["_pick"], *[numbered[c] for c in theirs])


def _seed(seed: int | None) -> int:
    return random.getrandbits(63) if seed is None else int(seed)


def _recommend_keys(requests: DataFrame, *keep: str) -> DataFrame:
    genre = F.col("genre")
    return requests.where(F.col("endpoint") == "recommend").select(
        *keep, "request_id",
        F.when(genre.isNull() | (genre == ""), F.lit(None).cast("string"))
        .otherwise(lower_genre(genre)).alias("_key"))


def recommend_batch(gold: DataFrame, requests: DataFrame, seed: int | None = None
                    ) -> DataFrame:
    """Answer every recommend request: one independent, repeatable draw each.

    `gold` is the gold table; the pool is its highly rated rows.  Requests
    with a null or empty genre draw from the whole pool.  Each request gives
    one row: 'ok' with the drawn candidate, or 'no_match' with nulls.
    """
    pool = filter_highly_rated(gold)
    drawn = _draw(_recommend_keys(requests), "_key", F.col("request_id"), pool, _seed(seed))
    status = F.when(F.col("movieId").isNotNull(), F.lit(OK)).otherwise(F.lit(NO_MATCH))
    return drawn.withColumn("status", status).select(*BATCH_RECOMMEND_COLUMNS)


def recommend_batch_by_version(gold: DataFrame, requests: DataFrame, version: str, seed: int) -> DataFrame:
    """recommend_batch where both tables have a column `version`, and a request draws from its own version.

    Adds the version and num_candidates, the number of candidates to draw from.
    """
    pool = filter_highly_rated(gold).withColumnRenamed(version, f"_of_{version}")
    drawn = _draw(_recommend_keys(requests, version), "_key", F.col("request_id"), pool, seed, version)
    status = F.when(F.col("movieId").isNotNull(), F.lit(OK)).otherwise(F.lit(NO_MATCH))
    return drawn.select("request_id", version, F.coalesce("_n", F.lit(0)).alias("num_candidates"),
                        status.alias("status"), *BATCH_RECOMMEND_COLUMNS[2:])


def _weighted_candidates(pool: DataFrame) -> DataFrame:
    """Distinct candidates with their multiplicity `_w` (partial aggregation
    absorbs repeated rows before the shuffle)."""
    return recommend_candidates(pool).groupBy("genre_key", *DRAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_w"))


def draw_score(seed) -> Column:
    """Exponential race key -ln(U)/w with U uniform in (0, 1) from a hash.

    `seed` is an integer or a BIGINT column; `_w` is the candidate's weight.

    The smallest key over a set of candidates is candidate i with
    probability w_i / sum(w): a weighted uniform draw that needs only a
    minimum, so each task keeps one row per group before any shuffle.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed).cast("bigint")
    unit = (F.pmod(F.xxhash64(seed_col, F.col("genre_key"),
                              *[F.col(c) for c in DRAW_COLUMNS]),
                   F.lit(2**53)).cast("double") + 0.5) / float(2**53)
    return -F.log(unit) / F.col("_w")


def recommend(gold: DataFrame, genre: str | None = None, seed: int | None = None
              ) -> DataFrame:
    """One random highly rated title, optionally of `genre`; no row if none.

    genres is the matching element, or without a genre the whole list as
    text ['A', 'B'].  Without a seed the draw differs from call to call.
    """
    key = None if genre is None or genre == "" else genre
    cands = _weighted_candidates(filter_highly_rated(gold))
    if key is None:
        cands = cands.where(F.col("genre_key").isNull())
    else:
        cands = cands.where(F.col("genre_key") == lower_genre(F.lit(key)))
    picked = cands.withColumn("_score", draw_score(_seed(seed))) \
        .orderBy("_score", *DRAW_COLUMNS).limit(1)
    return picked.select(
        "movieId", "title", "year",
        F.coalesce(F.col("genre"), F.col("genres_text")).alias("genres"),
        "average_rating", "num_ratings")


def recommend_every_genre(gold: DataFrame, seed: int | None = None) -> DataFrame:
    """One repeatable random pick per lower-cased genre key, and one for any.

    Each candidate gets an exponential race key from (seed, key, candidate);
    the per-key minimum is found with a per-key limit of one, kept in every
    task before the shuffle, so a popular genre is never gathered.
    """
    cands = _weighted_candidates(filter_highly_rated(gold)) \
        .withColumn("_score", draw_score(_seed(seed)))
    first = Window.partitionBy("genre_key").orderBy(
        "_score", *[F.col(c).asc_nulls_first() for c in DRAW_COLUMNS])
    return cands.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1) \
        .select("genre_key", "movieId", "title", "year", "genre", "average_rating",
                "num_ratings")


# --------------------------------------------------------------------------
# Both kinds at once
# --------------------------------------------------------------------------

def answer_requests(movies: DataFrame, gold: DataFrame, requests: DataFrame,
                    seed: int | None = None, catalog_empty: bool | None = None
                    ) -> DataFrame:
    """Answers to every request of the log, both endpoints, with the endpoint.

    rank is null for recommend rows; average_rating and num_ratings are null
    for top_by_genre rows.  Every request gets at least one row.
    """
    tops = top_by_genre_batch(movies, requests, catalog_empty).select(
        "request_id", F.lit("top_by_genre").alias("endpoint"), "status", "rank",
        "movieId", "title", "year", "genre",
        _typed_null("average_rating", "double"), _typed_null("num_ratings", "bigint"))
    recs = recommend_batch(gold, requests, seed).select(
        "request_id", F.lit("recommend").alias("endpoint"), "status",
        _typed_null("rank", "int"), "movieId", "title", "year", "genre",
        "average_rating", "num_ratings")
    return tops.unionByName(recs)


def request_statuses(movies: DataFrame, gold: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: request_id, endpoint, status.

    The status each request gets in the answers, computed from match and
    candidate counts alone, without ranking or drawing anything.
    """
    top, _ = _top_statuses(movies, parse_top_requests(requests), movies.isEmpty())
    keys = _recommend_keys(requests)
    sizes = recommend_pool_by_genre(filter_highly_rated(gold))
    rec = keys.join(sizes, keys["_key"].eqNullSafe(sizes["genre_key"]), "left").select(
        "request_id",
        F.when(F.col("num_candidates") > 0, F.lit(OK)).otherwise(F.lit(NO_MATCH))
        .alias("status"))
    return top.select("request_id", F.lit("top_by_genre").alias("endpoint"), "status") \
        .unionByName(rec.select("request_id", F.lit("recommend").alias("endpoint"), "status"))


def count_request_statuses(statuses: DataFrame) -> DataFrame:
    """Requests per endpoint and status, from one-row-per-request statuses."""
    return statuses.groupBy("endpoint", "status").agg(F.count(F.lit(1)).alias("num_requests"))


def request_status_counts(answers: DataFrame) -> DataFrame:
    """Requests per endpoint and status, from an answers table.

    Every request has exactly one row with a null rank or rank 1, so counting
    those rows counts requests without a distinct aggregation.
    """
    first = F.col("rank").isNull() | (F.col("rank") == 1)
    return answers.where(first).groupBy("endpoint", "status").agg(
        F.count(F.lit(1)).alias("num_requests"))
