"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Vectors are rounded to integers, so scores are exact.  One more coordinate
gives all vectors the same length, after which the highest inner product is
the smallest distance.  Queries and data are grouped by their nearest pivot.
Small summaries of the cells (radius and the distances nearest to the pivot)
bound how far a group's k nearest rows can lie, and data is copied only to
the groups it can matter to.  Groups are solved where their rows meet, and
the best k of each query are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.vectors import common_width, integer_vectors
from marquee.session import stored


SCALE = 64
K = 20
# Pivots, drawn by a hash of the id from rows in stored order.
PIVOTS = 64
# Queries of one group that are solved together: the bound on a task's memory.
QUERY_BLOCK = 2048
# The data of one query block is dealt into this many parts for each million rows.
PARTS_PER_MILLION = 64


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(-1, width)


def _cells(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Add each vector's nearest pivot and its distance to it.

    longest: the largest squared length; the extra coordinate fills up to it.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = sent.value
        own = (pivots ** 2).sum(1)
        for batch in batches:
            x = _lifted(_matrix(batch.column("vector"), pivots.shape[1] - 1), longest)
            square = np.maximum(own - 2 * x @ pivots.T + longest, 0)
            cell = square.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()),
                 pa.array(np.sqrt(square[np.arange(len(x)), cell]))],
                names=["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, cell int, distance double")


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    return np.hstack((x, np.sqrt(np.maximum(longest - (x ** 2).sum(1, keepdims=True), 0))))


def needed_cells(pivots: np.ndarray, data: dict[int, tuple[float, float, list[float]]],
                 queries: dict[int, float], k: int) -> list[tuple[int, int]]:
    """Pairs (query cell, data cell) between which one of the k nearest rows can lie.

    data: per cell the least and largest distance to its pivot and its k + 1
    least ones; queries: per cell the largest distance.  By the triangle
    inequality a row at distance d from pivot p is within
    radius + |pivot - p| + d of every query of a cell, and at least
    |pivot - p| - radius - d away.
    """
    gap = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(2), 0))
    out = []
    for q, radius in queries.items():
        # One row more than k, as a query can meet itself.
        near = np.sort(np.concatenate([radius + gap[q, c] + np.array(d) for c, (_, _, d) in data.items()]))
        bound = near[k] if len(near) > k else np.inf
        for c, (least, most, _) in data.items():
            away = max(gap[q, c] - radius - most, least - radius - gap[q, c])
            if away <= bound * (1 + 1e-9) + 1e-6:
                out.append((q, c))
    return out


def top_k(queries: DataFrame, data: DataFrame, k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k rows of `data` with the highest scores.

    Both tables have vec_id and embedding (numbers of one common length).
    Components become floor(scale * x), the score is their inner product.  A
    row with the query's own id is no result.  Ties go to the smaller vec_id;
    with fewer than k other rows all are returned.  Vectors that are null, or
    hold null or non-finite components or have another length than most, take
    no part.
    """
    names = "query_id long, rank int, vec_id long, score long"
    spark = data.sparkSession
    width = common_width(data)
    if not width:
        return spark.createDataFrame([], names)
    vectors = stored(integer_vectors(data, scale, width), "vectors")
    asked = integer_vectors(queries, scale, width)
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    facts = vectors.select("vector").unionByName(asked.select("vector")) \
        .agg(F.max(square).alias("longest")).first()
    if facts.longest is None:
        return spark.createDataFrame([], names)
    longest = float(facts.longest)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    if not chosen:
        return spark.createDataFrame([], names)
    pivots = _lifted(np.array([r.vector for r in chosen], np.float64).reshape(-1, width), longest)

    data_cells = stored(_cells(vectors, pivots, longest), "cells")
    query_cells = stored(_cells(asked, pivots, longest), "cells")
    near = Window.partitionBy("cell", "part").orderBy("distance")
    # A cell's k + 1 rows nearest to its pivot: first of each part, then of all.
    least = data_cells.select("cell", "distance", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part")) \
        .withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1) \
        .groupBy("cell").agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k + 1).alias("least"))
    most = data_cells.groupBy("cell").agg(F.max("distance").alias("most"), F.count("*").alias("n"))
    summary = {r.cell: (r.least[0], r.most, r.least) for r in least.join(most, "cell").collect()}
    groups = query_cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    pairs = needed_cells(pivots, summary, {r.cell: r.radius for r in groups}, k)

    # Cells with few queries share a block of up to QUERY_BLOCK; a cell with
    # more is dealt into several.
    total = data_cells.count()
    parts = -(-total * PARTS_PER_MILLION // 1_000_000)
    blocks, number, room = [], 0, QUERY_BLOCK
    for r in sorted(groups, key=lambda r: r.cell):
        if r.n > room:
            number, room = number + 1, QUERY_BLOCK
        split = -(-r.n // QUERY_BLOCK)
        blocks.append((r.cell, number, split))
        number, room = (number, room - r.n) if split == 1 else (number + split, QUERY_BLOCK)
    of_cell = {cell: (first, split) for cell, first, split in blocks}
    wanted = sorted({(c, of_cell[q][0] + i) for q, c in pairs for i in range(of_cell[q][1])})
    block_table = F.broadcast(spark.createDataFrame(blocks, "in_cell int, first int, split int"))
    wanted_table = F.broadcast(spark.createDataFrame(wanted, "in_cell int, block int"))

    routed = data_cells.join(wanted_table, F.col("cell") == F.col("in_cell")) \
        .select("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                F.lit(1).alias("kind"), "vec_id", "vector")
    posed = query_cells.join(block_table, F.col("cell") == F.col("in_cell")) \
        .select((F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("split"))).cast("int").alias("block"),
                F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                F.lit(0).alias("kind"), "vec_id", "vector")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block and part, queries before data."""
        state: dict = {"key": None}

        def finish() -> Iterator[pa.RecordBatch]:
            if state["key"] is not None and len(state.get("score", ())):
                score, ids = state["score"], state["ids"]
                held = ids >= 0
                query = np.repeat(state["queries"], held.sum(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(ids[held]), pa.array(score[held].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

        def add(ids: np.ndarray, x: np.ndarray) -> None:
            score = state["x"] @ x.T
            score[state["queries"][:, None] == ids[None]] = -np.inf
            score = np.hstack((state["score"], score))
            ids = np.hstack((state["ids"], np.broadcast_to(ids, (len(score), len(ids)))))
            ids = np.where(np.isneginf(score), -1, ids)
            if score.shape[1] > k:
                # Scores at the k-th place can tie: drop what is below, then order by id.
                edge = -np.partition(-score, k - 1, axis=1)[:, k - 1:k]
                rows = []
                for s, i, e in zip(score, ids, edge):
                    kept = np.flatnonzero(s >= e)
                    rows.append(kept[np.lexsort((i[kept], -s[kept]))[:k]])
                best = np.array(rows)
                score, ids = np.take_along_axis(score, best, 1), np.take_along_axis(ids, best, 1)
            state["score"], state["ids"] = score, ids

        for batch in batches:
            block, part, kind, ids = (batch.column(i).to_numpy() for i in range(4))
            x = _matrix(batch.column("vector"), width)
            cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0) | (np.diff(kind) != 0)) + 1
            for i, j in zip([0, *cuts], [*cuts, len(ids)]):
                if i == j:
                    continue
                if state["key"] != (block[i], part[i]):
                    yield from finish()
                    state = {"key": (block[i], part[i]), "queries": np.empty(0, np.int64),
                             "x": np.empty((0, width)), "score": np.empty((0, 0)), "ids": np.empty((0, 0), np.int64)}
                if kind[i] == 0:
                    state["queries"] = np.concatenate((state["queries"], ids[i:j]))
                    state["x"] = np.vstack((state["x"], x[i:j]))
                    state["score"] = np.empty((len(state["x"]), 0))
                    state["ids"] = np.empty((len(state["x"]), 0), np.int64)
                elif len(state["queries"]):
                    for a in range(i, j, 1024):
                        add(ids[a:min(a + 1024, j)], x[a:min(a + 1024, j)])
        yield from finish()

    found = posed.unionByName(routed).repartition("block", "part") \
        .sortWithinPartitions("block", "part", "kind") \
        .mapInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
