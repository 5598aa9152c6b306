"""Incremental gold maintenance: merge later rating batches into stored gold.

The store under a root folder keeps:

    batches/<id>  rating sums and counts per movie of one applied batch
    sums/         per-movie rating sums and counts, as a change log
    gold/         the gold table, as a change log
    ledger/       one row per applied batch: batch_id, version

Sums and counts merge by addition, so a batch is folded in without reading
earlier ratings again, and both logs receive only the rows of the movies
the batch touched (see marquee.streaming.changelog.ChangeLog; every 16th
version holds the whole table).  The ledger is written last and decides
which version readers see; a batch whose id is in the ledger is skipped,
and a run stopped before its ledger row is written is redone from the
previous version, so no rating is counted twice or lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.ratings import (
    GOLD_COLUMNS,
    gold_from_summary,
    rating_sums,
    summary_from_sums,
)
from marquee.sources import files
from marquee.sources.paths import path_exists
from marquee.streaming.changelog import ChangeLog


def _safe_name(batch_id: str) -> str:
    """A folder name for a batch id (letters, digits, '-', '_', '.' kept)."""
    return "".join(c if c.isalnum() or c in "-_." else "_" for c in str(batch_id))


def _added(name: str, data_type) -> Column:
    """A sum of the batch and its stored value; null while neither has one."""
    return F.coalesce(F.col(name) + F.col(f"old_{name}"), name, f"old_{name}").cast(data_type).alias(name)


class GoldStore:
    """Stored gold kept current by applying rating batches (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sums_log = ChangeLog(spark, f"{self.root}/sums", "movieId", schemas.RATING_SUMS,
                                  compact_every)
        self.gold_log = ChangeLog(spark, f"{self.root}/gold", "movieId", schemas.GOLD,
                                  compact_every)

    @property
    def _ledger(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self._ledger):
            return files.empty_table(self.spark, "batch_id string, version int")
        return self.spark.read.schema("batch_id string, version int").parquet(self._ledger)

    def _state(self) -> tuple[int | None, set[str]]:
        # The ledger has one row per applied batch, so it stays small.
        rows = self.ledger().collect()
        latest = max((r["version"] for r in rows), default=None)
        return latest, {r["batch_id"] for r in rows}

    def current_version(self) -> int | None:
        return self._state()[0]

    def gold(self) -> DataFrame:
        version = self.current_version()
        stored = None if version is None else self.gold_log.read(before=version + 1)
        return files.empty_table(self.spark, schemas.GOLD) if stored is None else stored

    def sums(self) -> DataFrame:
        version = self.current_version()
        stored = None if version is None else self.sums_log.read(before=version + 1)
        return files.empty_table(self.spark, schemas.RATING_SUMS) if stored is None else stored

    def _commit(self, batch_id: str, version: int) -> None:
        files.one_row(self.spark, batch_id=str(batch_id), version=int(version)) \
            .write.mode("append").parquet(self._ledger)

    def apply(self, movies: DataFrame, ratings: DataFrame, batch_id: str,
              min_ratings: int = schemas.MIN_RATINGS_FOR_GOLD) -> bool:
        """Fold one batch of raw ratings into the store; False if already applied.

        Gold rows of movies the batch touches are recomputed, movies whose
        count now exceeds `min_ratings` are inserted, and all other gold rows
        are carried over unchanged.
        """
        latest, applied = self._state()
        batch_id = str(batch_id)
        if batch_id in applied:
            return False
        version = 0 if latest is None else latest + 1
        # The batch's per-movie sums are stored once and read back, so the
        # batch of ratings is read and aggregated a single time.
        batch_path = f"{self.root}/batches/{_safe_name(batch_id)}"
        files.write_parquet(rating_sums(ratings), batch_path)
        batch = self.spark.read.schema(schemas.RATING_SUMS).parquet(batch_path)
        previous = self.sums_log.read(before=version)
        if previous is None:
            touched = batch
        else:
            # One join: the batch's movies with what is stored of them.
            old = previous.select(*[F.col(c).alias(f"old_{c}") for c in previous.columns])
            touched = batch.join(old, F.col("movieId") == F.col("old_movieId"), "left").select(
                "movieId", *[_added(f.name, f.dataType) for f in schemas.RATING_SUMS.fields[1:]])
        touched_path = f"{self.root}/touched/v={version}"
        files.write_parquet(touched, touched_path)
        touched = self.spark.read.schema(schemas.RATING_SUMS).parquet(touched_path)
        self.sums_log.write(touched, version)
        updated = gold_from_summary(movies, summary_from_sums(touched), min_ratings)
        self.gold_log.write(updated.select(*GOLD_COLUMNS), version)
        self._commit(batch_id, version)
        return True
