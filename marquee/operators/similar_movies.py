"""Movies that the same users like."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.numbering import number_within
from marquee.session import stored

# Liked movies of one user that are paired in one place.
BLOCK = 256
# Movies that more users like are paired with each other apart, since no task should read all their users.
POPULAR = 50_000
# Likes of users of a movie that are counted at a time.
COUNTED_TOGETHER = 1 << 22


def liked_movies(ratings: DataFrame, above: float = schemas.RECOMMEND_MIN_AVERAGE) -> DataFrame:
    """Distinct (userId, movieId) where the user rated the movie above `above` at least once."""
    return ratings.where((F.col("rating") > above) & ~F.isnan("rating") & F.col("movieId").isNotNull()) \
        .select("userId", "movieId").distinct()


def common_users(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """(a, b, num_common): users who like both of two movies a < b, for all pairs that have any.

    A user's movies are dealt into blocks, and each pair of blocks is a key of
    its own: a user with very many likes is spread over many tasks.  Counts are
    added up in each task before they are shuffled.
    """
    sizes = likes.groupBy("userId").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = likes.join(sizes, "userId").withColumn("own", F.pmod(F.xxhash64("movieId"), F.col("blocks")).cast("int"))
    low = dealt.select("userId", F.col("own").alias("low"), F.col("movieId").alias("x"),
                       F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    high = dealt.select("userId", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"),
                        F.col("movieId").alias("y"))
    # Two blocks meet once; within a block each pair is taken once.
    return low.join(high, ["userId", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y"))) \
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")) \
        .agg(F.count("*").alias("num_common"))


def _first_of_each(group: np.ndarray, common: np.ndarray, other: np.ndarray, k: int) -> np.ndarray:
    """Where the k smallest of `other` stand for each group and number of common users."""
    order = np.lexsort((other, common, group))
    group, common = group[order], common[order]
    new = np.ones(len(order), bool)
    new[1:] = (group[1:] != group[:-1]) | (common[1:] != common[:-1])
    at = np.arange(len(order))
    return order[at - np.maximum.accumulate(np.where(new, at, 0)) < k]


def _candidates(likes: DataFrame, blocks: int, usual: int, k: int) -> DataFrame:
    """(a, b, num_common): for every movie a those movies b that can be among its k most similar.

    `likes` has (userId, place); places number the movies by rising likes and
    id.  Of the movies that share equally many users with a, those with the
    fewest likes are the most similar, so the k first places are enough.

    A task counts for one block of movies.  It gets the likes of their users,
    so the pairs, which are many more, are never shuffled.  Movies behind place
    `usual` are in no block: they are counted from the side of the others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            of, liked = batch.column("block").to_numpy(), batch.column("liked")
            sizes, flat = np.diff(liked.offsets.to_numpy()), liked.flatten().to_numpy()
            for block in np.unique(of).tolist():
                own = of == block
                held.setdefault(block, []).append((sizes[own], flat[np.repeat(own, sizes)]))
        popular = [np.empty((3, 0), np.int64)]
        for block in list(held):
            sizes, flat = (np.concatenate(x) for x in zip(*held.pop(block)))
            for a, b, common in _count_block(sizes, flat, block):
                far = b > usual
                kept = np.flatnonzero(far)
                kept = kept[_first_of_each(b[kept], common[kept], a[kept], k)]
                popular.append(np.stack((b[kept], a[kept], common[kept])))
                # Most pairs share one user; they are in order already.
                one = np.flatnonzero(common == 1)
                more = np.flatnonzero(common > 1)
                first = np.searchsorted(a[one], a[one])
                one = one[np.arange(len(one)) - first < k]
                kept = np.concatenate((one, more[_first_of_each(a[more], common[more], b[more], k)]))
                yield rows(a[kept], b[kept], common[kept])
        a, b, common = np.concatenate(popular, axis=1)
        kept = _first_of_each(a, common, b, k)
        yield rows(a[kept], b[kept], common[kept])

    def _count_block(sizes: np.ndarray, flat: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, ...]]:
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        at = np.flatnonzero((flat % blocks == block) & (flat <= usual))
        user = np.searchsorted(starts, at, "right") - 1
        order = np.argsort(flat[at], kind="stable")
        movie, user = flat[at][order].astype(np.int64), user[order]
        done = np.cumsum(sizes[user], dtype=np.int64)
        ends = np.append(np.flatnonzero(np.diff(movie)) + 1, len(movie))
        begin = 0
        while begin < len(movie):
            # Whole movies, at least one.
            limit = (done[begin - 1] if begin else 0) + COUNTED_TOGETHER
            fit = np.searchsorted(done[ends - 1], limit, "right")
            end = ends[max(fit - 1, np.searchsorted(ends, begin, "right"))]
            n = sizes[user[begin:end]]
            shift = starts[user[begin:end]] - (np.cumsum(n) - n)
            pairs = np.repeat(movie[begin:end] << 32, n) | flat[np.repeat(shift, n) + np.arange(n.sum())]
            pairs.sort()
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            common = np.diff(first, append=len(pairs))
            a, b = pairs[first] >> 32, pairs[first] & 0xFFFFFFFF
            other = a != b
            yield a[other], b[other], common[other]
            begin = end

    def rows(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))],
                                          names=["a", "b", "num_common"])

    own = F.transform(F.filter("liked", lambda x: x <= usual), lambda x: x % blocks)
    return likes.where("userId is not null").groupBy("userId").agg(F.collect_list("place").alias("liked")) \
        .where(F.size("liked") > 1).select(F.explode(F.array_distinct(own)).alias("block"), "liked") \
        .repartitionById(blocks, F.col("block")).mapInArrow(count, "a int, b int, num_common long")


def similar_movies(movie_ids: DataFrame, ratings: DataFrame, k: int = 10, popular: int = POPULAR) -> DataFrame:
    """The k most similar movies for each of `movie_ids` (distinct movieId), among themselves.

    The similarity of two movies is the number of users who like both divided
    by the number who like at least one; only pairs above 0 are listed, and
    ties go to the smaller id.
    """
    likes = stored(liked_movies(ratings).join(movie_ids, "movieId", "left_semi"), "likes")
    totals = likes.groupBy("movieId").agg(F.count("*").alias("likes"))
    totals = stored(number_within(totals, [], [F.col("movieId")], "place", bucket=F.col("likes")), "liked_movies")
    facts = totals.agg(F.sum("likes").alias("likes"), F.count("*").alias("movies"),
                       F.count(F.when(F.col("likes") <= popular, 1)).alias("usual")).first()
    placed = likes.join(totals.select("movieId", "place"), "movieId").select("userId", "place")
    # More blocks mean less to hold for each task, but more copies of the users' likes.
    pairs = _candidates(placed, ceil(sqrt(facts.likes or 1) / 100), facts.usual, k)
    if facts.usual < facts.movies:
        both = common_users(placed.where(F.col("place") > facts.usual).withColumnRenamed("place", "movieId"))
        pairs = pairs.unionByName(both).unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"), "num_common"))

    def side(place: str, movie: str) -> DataFrame:
        return totals.select(F.col("place").alias(place), F.col("movieId").alias(movie), F.col("likes").alias(f"likes_{place}"))

    best = Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similar_movieId")
    return pairs.join(side("b", "similar_movieId"), "b").join(side("a", "movieId"), "a") \
        .withColumn("similarity", F.col("num_common") / (F.col("likes_a") + F.col("likes_b") - F.col("num_common"))) \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("movieId", "rank", "similar_movieId", "num_common", "similarity")
