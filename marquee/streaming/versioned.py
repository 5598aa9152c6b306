"""A table rewritten whole by each micro-batch, under the batch's own folder.

    <path>/batch=<id>/   the table as of micro-batch <id>
    <path>/_commits/     one row per committed batch id

foreachBatch may run a batch again after a failure; it then overwrites the
same folder, so the stored result is the same as if it had run once.  A
batch counts as committed once its id is in the commit log, which is written
after the data.  Readers take the latest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.files import one_row
from marquee.sources.paths import path_exists


class VersionedTable:
    """A table with one folder per micro-batch and a commit log (module doc)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def latest(self) -> int | None:
        if not path_exists(self.spark, self._commits()):
            return None
        value = self.spark.read.schema("batch_id bigint").parquet(self._commits()) \
            .agg(F.max("batch_id")).first()[0]
        return None if value is None else int(value)

    def read(self, batch_id: int | None = None) -> DataFrame | None:
        batch_id = self.latest() if batch_id is None else batch_id
        if batch_id is None:
            return None
        return self.spark.read.parquet(f"{self.path}/batch={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        one_row(self.spark, batch_id=int(batch_id)).write.mode("append").parquet(self._commits())

    def upsert(self, changed: DataFrame, key: str, batch_id: int) -> None:
        """Store the previous committed table with `changed` rows replacing
        those of the same key."""
        previous = self.latest()
        if previous is not None and previous >= batch_id:
            # A replay of an already committed batch: find the table it built on.
            previous = self.latest_before(batch_id)
        merged = changed
        if previous is not None:
            merged = self.read(previous).join(changed.select(key), key, "left_anti") \
                .unionByName(changed)
        self.write(merged, batch_id)

    def latest_before(self, batch_id: int) -> int | None:
        value = self.spark.read.schema("batch_id bigint").parquet(self._commits()) \
            .where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        return None if value is None else int(value)
