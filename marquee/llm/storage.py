"""Joins against small sides, and names for their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def new_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called so."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a side of a join for broadcast if its counted rows are few.

    For narrow tables of numbers only.  Larger sides are left to Spark, which
    shuffles both sides.
    """
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
