"""Exact row numbering within groups, safe for very large or skewed groups.

A window ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends a whole
group to one task, and one popular genre can hold a third of all rows.  So a
group is divided into buckets that keep its order, such as release years:

1. rows are counted per (key, bucket), map-side first;
2. a running sum of the counts gives each bucket's offset in its group;
3. with a limit, buckets that begin behind it are dropped where they are read;
4. the rows left are numbered within their bucket and moved by its offset.

Any limit takes this one way, and nothing is collected or checkpointed.
Identical rows all fall into one bucket, so they are folded into (row, count)
before they are numbered and handed out again in chunks of at most COPY_CHUNK.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most copies of one row that travel together as one chunk.
COPY_CHUNK = 1024

# Hash buckets per key for draw numbering; a constant, so that numbers do not
# depend on the cluster or on partitioning.
DRAW_BUCKETS = 1024


def fold_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Identical rows as one row per chunk: the row, `_chunk` (0, 1, ...) and
    `_copies` (at most `chunk`).  The count is aggregated map-side first."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_w"))
    last = F.floor((F.col("_w") - 1) / chunk).cast("long")
    return (counted
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("_copies", F.least(F.lit(chunk).cast("long"),
                                           F.col("_w") - F.col("_chunk") * chunk))
            .drop("_w"))


def unfold_copies(df: DataFrame) -> DataFrame:
    """One row per copy again (the inverse of fold_copies), in place."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"),
                                                        F.col("_copies"))))
            .drop("_copy", "_copies", "_chunk"))


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "rank", bound: int | str | None = None,
                  bucket: Column | None = None) -> DataFrame:
    """Add `name`, the 1-based position of each row within its `keys` group.

    `order` should be a total order of the rows' values (rows that tie on it
    must be interchangeable).  `bucket` is an expression without nulls whose
    ascending order agrees with `order`; groups too large for one task need
    it.  With `bound`, a number or the name of a column that is constant in
    each group, only rows with position <= bound are returned.  `keys` may be
    empty for one global numbering.  Null keys form their own group.
    """
    keys, columns = list(keys), df.columns
    limit = F.lit(None) if bound is None else F.col(bound) if isinstance(bound, str) else F.lit(bound)
    rows = df.withColumn("_bucket", F.lit(0) if bucket is None else bucket)
    sizes = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"),
                                               F.first(limit).alias("_limit"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(
        F.col("_bucket").alias("_o_bucket"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_limit",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    if bound is not None:
        offsets = offsets.where(F.col("_offset") < F.col("_limit"))
    cond = [rows["_bucket"] == offsets["_o_bucket"]]
    cond += [rows[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    kept = fold_copies(rows.join(offsets, cond).select(*columns, "_bucket", "_offset", "_limit"))
    before = (Window.partitionBy(*keys, "_bucket").orderBy(*order, "_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_offset") + F.coalesce(F.sum("_copies").over(before), F.lit(0))
    numbered = (kept.withColumn("_first", first)
                .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
                .withColumn(name, (F.col("_first") + F.col("_copy")).cast("int")))
    if bound is not None:
        numbered = numbered.where(F.col(name) <= F.col("_limit"))
    return numbered.select(*columns, name)


def number_for_draws(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     name: str = "draw", buckets: int = DRAW_BUCKETS
                     ) -> tuple[DataFrame, DataFrame]:
    """Number each key group's rows 1..n in a fixed order, for random draws.

    The order is (bucket, columns) with bucket = pmod(xxhash64(columns,
    chunk), buckets): a function of the rows' values and copy counts only,
    so the same rows get the same numbers on any cluster.  Each window
    partition is one (key, bucket) pair, about 1/buckets of a key, so a
    popular key is spread over many tasks, and copies of one row are spread
    by chunk (see fold_copies); bucket offsets come from a table of at most
    `buckets` rows per key.  Nothing is sampled or checkpointed.

    Returns (numbered rows, sizes) where sizes has one row per key with the
    column `_n`, the number of rows of that key.
    """
    keys = list(keys)
    chunks = fold_copies(df)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in columns], F.col("_chunk")),
                    F.lit(buckets))
    with_bucket = chunks.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(*keys, "_bucket").agg(F.sum("_copies").alias("_size"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                           F.col("_bucket").alias("_o_bucket"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*keys, "_bucket").orderBy(
        *[F.col(c).asc_nulls_first() for c in columns])
    numbered = unfold_copies(with_bucket).withColumn("_local", F.row_number().over(local))
    cond = [numbered["_bucket"] == offsets["_o_bucket"]]
    cond += [numbered[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys]
    out = numbered.join(offsets, cond, "inner").withColumn(
        name, (F.col("_local") + F.col("_offset")).cast("long"))
    out = out.drop("_bucket", "_local", "_offset", "_o_bucket", *[f"_o_{k}" for k in keys])
    totals = sizes.groupBy(*keys).agg(F.sum("_size").cast("long").alias("_n"))
    return out, totals
