"""A keyed table kept as a log of per-micro-batch changes.

    <path>/batch=<id>/   rows written by micro-batch <id>
    <path>/_commits/     one row per committed batch: batch_id, full

A batch folder holds only the rows of the keys that batch changed, so a
micro-batch writes in proportion to its changes, not to the table.  Every
`compact_every`-th batch (batch 0 first) writes the whole table instead (a
full batch), so a reader needs only the last full batch and the change
batches after it: for each key, the rows of the newest batch that holds the
key.  A replayed batch rewrites its own folder with the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.files import one_row
from marquee.sources.paths import path_exists


class ChangeLog:
    """A keyed table stored as full and change batches (see module doc)."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType,
                 compact_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.compact_every = compact_every

    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    def _batches(self, before: int | None) -> list[int]:
        """Committed batch ids a reader needs: the last full one and later."""
        if not path_exists(self.spark, self._commits_path()):
            return []
        commits = self.spark.read.schema("batch_id bigint, full boolean") \
            .parquet(self._commits_path())
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        # One row per committed micro-batch: a small table.
        rows = commits.distinct().collect()
        fulls = [r["batch_id"] for r in rows if r["full"]]
        start = max(fulls) if fulls else min((r["batch_id"] for r in rows), default=0)
        return sorted({int(r["batch_id"]) for r in rows if r["batch_id"] >= start})

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as of the newest committed batch (below `before`)."""
        ids = self._batches(before)
        if not ids:
            return None
        if len(ids) == 1:
            # No later batch can hold newer rows, so no key has to be looked up.
            return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={ids[0]}")
        parts = [self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={b}")
                 .withColumn("_batch", F.lit(b).cast("long")) for b in ids]
        rows = reduce(DataFrame.unionByName, parts)
        newest = rows.groupBy(self.key).agg(F.max("_batch").alias("_newest")) \
            .withColumnRenamed(self.key, "_newest_key")
        return rows.join(newest, (rows[self.key].eqNullSafe(newest["_newest_key"]))
                         & (rows["_batch"] == newest["_newest"]), "inner") \
            .select(*[f.name for f in self.schema.fields])

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows of the keys micro-batch `batch_id` changed."""
        full = batch_id % self.compact_every == 0
        content = changed.select(*[f.name for f in self.schema.fields])
        if full:
            previous = self.read(before=batch_id)
            if previous is not None:
                content = previous.join(changed.select(self.key).distinct(), self.key,
                                        "left_anti").unionByName(content)
        content.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        one_row(self.spark, batch_id=int(batch_id), full=bool(full)) \
            .write.mode("append").parquet(self._commits_path())
