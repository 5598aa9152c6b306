"""Personal recommendations from a rating model that knows movies, users and their tastes.

A rating is predicted as the mean of all ratings, plus what is usual for the
movie, plus what is usual for the user, plus the user's taste for the movie's
genres.  Each part is the mean of what the parts before leave open, drawn
towards 0 where few ratings support it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.session import stored

# So many ratings without any deviation are added to each mean.
MOVIE_PRIOR, USER_PRIOR, TASTE_PRIOR = 5, 5, 30
# Genres that users can have a taste for: the most frequent ones.
GENRES = 32
# Movies that are sent to all tasks at a time, and users scored together there.
MOVIE_BLOCK, USER_BLOCK = 1_000_000, 64
PREDICTIONS = "userId long, movieId long, predicted_rating double, held_out_rating double"


def recommend_for_every_user(movies: DataFrame, ratings: DataFrame, until: int, k: int = 10,
                             min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD) -> DataFrame:
    """(userId, movieId, predicted_rating, rank, held_out_rating): what each user would probably like best.

    Only ratings from 0.5 to 5 of catalog movies count.  Those before `until`
    (seconds since 1970) teach the model; movies with more than `min_ratings`
    of them take part, for each user who rated one.  Returned are a user's k
    best predictions among movies not rated before `until`, ranked, and those
    that the user rated later, with the mean of these ratings.
    """
    spark = ratings.sparkSession
    catalog = movies.select("movieId", F.explode("genres").alias("genre")).distinct()
    usable = ratings.where(F.col("rating").between(0.5, 5)) \
        .join(movies.select("movieId").distinct(), "movieId", "left_semi")
    known = usable.where(F.col("timestamp") < until)
    sums = stored(known.groupBy("movieId").agg(F.sum("rating").alias("total"), F.count("*").alias("n"))
                  .where(F.col("n") > min_ratings), "known_movies")
    facts = sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.count("*").alias("movies")).first()
    names = "userId long, movieId long, predicted_rating double, rank int, held_out_rating double"
    if not facts.n:
        return spark.createDataFrame([], names)
    mean = facts.total / facts.n
    usual = sums.select("movieId", ((F.col("total") - mean * F.col("n")) / (F.col("n") + MOVIE_PRIOR)).alias("usual"))

    left = stored(known.join(usual, "movieId").select(
        "userId", "movieId", (F.col("rating") - mean - F.col("usual")).alias("left")), "known_ratings")
    users = left.groupBy("userId").agg((F.sum("left") / (F.count("*") + USER_PRIOR)).alias("own"),
                                       F.collect_set("movieId").alias("seen"))
    common = catalog.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(GENRES).collect()
    number = {r.genre: i for i, r in enumerate(common)}
    numbers = spark.createDataFrame([(g, i) for g, i in number.items()], "genre string, place int")
    # A movie's genres share its weight.
    genres = catalog.join(F.broadcast(numbers), "genre").groupBy("movieId").agg(F.collect_list("place").alias("places"))
    tastes = left.join(genres, "movieId").join(users.select("userId", "own"), "userId") \
        .select("userId", F.explode("places").alias("place"), (F.col("left") - F.col("own")).alias("left")) \
        .groupBy("userId", "place").agg((F.sum("left") / (F.count("*") + TASTE_PRIOR)).alias("taste")) \
        .groupBy("userId").agg(F.collect_list(F.struct("place", "taste")).alias("tastes"))
    later = usable.where(F.col("timestamp") >= until).groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")) \
        .groupBy("userId").agg(F.collect_list(F.struct("movieId", "rating")).alias("later"))
    profiles = stored(users.join(tastes, "userId", "left").join(later, "userId", "left"), "user_profiles")

    blocks = -(-facts.movies // MOVIE_BLOCK)
    described = stored(usual.join(genres, "movieId", "left").select(
        "movieId", "usual", F.sort_array("places").alias("places"),
        F.pmod(F.xxhash64("movieId"), F.lit(blocks)).alias("block")), "described_movies")
    parts = []
    for block in range(blocks):
        own = described.where(F.col("block") == block).drop("block").toArrow().sort_by("movieId")
        parts.append(_best_of_block(profiles, own, mean, k))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    best = Window.partitionBy("userId").orderBy(F.desc("predicted_rating"), "movieId")
    return found.withColumn("place", F.row_number().over(best)) \
        .where((F.col("place") <= k) | F.col("held_out_rating").isNotNull()) \
        .select("userId", "movieId", "predicted_rating", F.when(F.col("place") <= k, F.col("place")).alias("rank"),
                "held_out_rating")


def _best_of_block(profiles: DataFrame, movies: pa.Table, mean: float, k: int) -> DataFrame:
    """Each user's k best predictions among some movies, and those for movies rated later.

    Not every movie is scored for every user: the work for a user grows with
    the number of different sets of genres, not with that of movies.

    Anything better than a later rated movie that is not among the user's k
    best is left out, which does not change which rows are.
    """
    if not len(movies):
        return profiles.sparkSession.createDataFrame([], PREDICTIONS)
    ids, usual = movies["movieId"].to_numpy(), mean + movies["usual"].to_numpy()
    # Movies with the same genres differ only by what is usual for them, so each user's order of them is the same.
    kinds: dict[tuple[int, ...], int] = {}
    kind = np.array([kinds.setdefault(tuple(p or ()), len(kinds)) for p in movies["places"].to_pylist()], np.int32)
    features = np.zeros((GENRES + 1, len(kinds)))
    features[0] = 1
    for places, i in kinds.items():
        for place in places:
            features[1 + place, i] = 1 / len(places)
    order = np.lexsort((ids, -usual, kind)).astype(np.int32)
    starts = np.searchsorted(kind[order], np.arange(len(kinds) + 1))
    # The k best movies of each kind; where it has fewer, a place behind all movies.
    at = starts[:-1, None] + np.arange(k)
    heads = np.where(at < starts[1:, None], np.append(order, 0)[np.minimum(at, len(ids))], len(ids))
    sent = profiles.sparkSession.sparkContext.broadcast((ids, np.append(usual, -np.inf), kind, features, order, starts, heads))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, usual, kind, features, order, starts, heads = sent.value
        top = usual[heads[:, 0]]

        def lists(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
            """The row of every element, and the elements."""
            return np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()), column.flatten()

        def place(rows: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Which of the wanted movies are here, their places, and where each row's begin."""
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            here = np.flatnonzero(ids[at] == wanted)
            return here, at[here], np.searchsorted(rows[here], np.arange(count + 1))

        def best_unseen(tastes: np.ndarray, seen: np.ndarray) -> list[int]:
            """The k best movies that are not in `seen`, looked for only in kinds that can have one."""
            promise = tastes + top
            some = np.argpartition(-promise, 2 * k)[:2 * k] if len(promise) > 2 * k else np.arange(len(promise))
            scores = np.where(seen[heads[some]], -np.inf, tastes[some, None] + usual[heads[some]]).ravel()
            edge = -np.partition(-scores, k - 1)[k - 1]
            able = np.flatnonzero(promise >= edge)
            hidden = seen[heads[able]]
            found = [heads[able][~hidden]]
            # Where some of a kind's best are seen, others move up.
            for i in able[hidden.any(axis=1) & (starts[able + 1] - starts[able] > k)].tolist():
                begin, end, missing, step = starts[i] + k, starts[i + 1], int(seen[heads[i]].sum()), k
                while begin < end and missing > 0 and tastes[i] + usual[order[begin]] >= edge:
                    part = order[begin:min(begin + step, end)]
                    part = part[~seen[part]]
                    found.append(part)
                    begin, step, missing = begin + step, 2 * step, missing - len(part)
            taken = np.concatenate(found)
            return taken[np.lexsort((ids[taken], -(tastes[kind[taken]] + usual[taken])))[:k]].tolist()

        seen = np.zeros(len(ids) + 1, bool)
        seen[-1] = True
        for part in (b.slice(i, USER_BLOCK) for b in batches for i in range(0, len(b), USER_BLOCK)):
            profile = np.zeros((len(part), len(features)))
            profile[:, 0] = part.column("own").to_numpy()
            row, tastes = lists(part.column("tastes"))
            places, taste = tastes.flatten()
            profile[row, 1 + places.to_numpy()] = taste.to_numpy()
            row, known = lists(part.column("seen"))
            _, known, known_from = place(row, known.to_numpy(), len(part))
            row, later = lists(part.column("later"))
            movie, rating = later.flatten()
            here, held, held_from = place(row, movie.to_numpy(), len(part))
            rating = rating.to_numpy(zero_copy_only=False)[here]
            out = []
            for i, (user, tastes) in enumerate(zip(part.column("userId").to_pylist(), profile @ features)):
                own = known[known_from[i]:known_from[i + 1]]
                seen[own] = True
                rated = slice(held_from[i], held_from[i + 1])
                later = {m: r for m, r in zip(held[rated].tolist(), rating[rated].tolist()) if not seen[m]}
                best = best_unseen(tastes, seen)
                seen[own] = False
                out += [(user, int(ids[m]), float(tastes[kind[m]] + usual[m]), later.get(m))
                        for m in dict.fromkeys([*best, *later])]
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                names=["userId", "movieId", "predicted_rating", "held_out_rating"])

    return profiles.select("userId", "own", "seen", "tastes", "later") \
        .mapInArrow(score, PREDICTIONS)
