"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step: every node hands its neighbours to its smallest one.

    With `larger`, a node moves its larger neighbours, else its smaller ones
    and itself.  Either keeps the components as they are.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")) \
        .select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = both.join(least, F.col("a") == F.col("node"))
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of `edges` (a, b: long); component is its smallest id.

    Alternates the two star contractions of Kiveris et al. (2014) until the
    edges stay the same, which takes about log(n) rounds.  Each round's edges
    are written to the shared folder.  Edges from a node to itself and null
    ends are ignored.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        edges = stored(_stars(_stars(edges, True), False), "edges")
    # Every edge now joins a node to the smallest id of its component.
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
