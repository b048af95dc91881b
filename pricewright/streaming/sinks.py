"""Parquet streaming sinks with exactly-once writes. Each micro-batch is written to its own directory."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import storage
from pricewright.sources.tables import create_local_table, write_parquet

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by `batch`, readable by any batch or streaming Parquet reader.

    Each batch is written to a hidden staging directory and committed by renaming it, like a streaming checkpoint.
    Writes are idempotent: replaying a committed batch is a no-op.
    """

    spark: SparkSession
    path: str
    schema: str

    def holds(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self._folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.holds(batch_id):
            staging_path = f"{self.path}/_unfinished-{uuid.uuid4().hex}"
            write_parquet(df, staging_path)
            storage.rename(self.spark, staging_path, self._folder(batch_id))

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in storage.list_subfolders(
                self.spark, self.path, f"{BATCH_COLUMN}=*"
            )
        )

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches without listing other partitions, or all batches if `batch_ids` is None."""
        batch_paths = [
            self._folder(batch_id)
            for batch_id in (self.batch_ids() if batch_ids is None else batch_ids)
        ]
        if not batch_paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, where `merge_fn` resolves rows that share a key.

    Each batch writes only its own rows, so its write cost is independent of table size. Reads merge the latest
    snapshot with all subsequent batches. Older files are never read again and can safely be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        batches_per_snapshot: int = 50,
    ):
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._merge = merge_fn
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        self._changes.append(df, batch_id)
        if (batch_id + 1) % self._batches_per_snapshot == 0:
            self._snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        change_ids = [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        return self._merge(
            self._snapshots.read(snapshot_ids).unionByName(
                self._changes.read(change_ids)
            )
        )
