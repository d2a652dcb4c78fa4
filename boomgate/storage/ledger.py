"""Idempotent storage for per-batch aggregates: replaying a batch doesn't change the result."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from boomgate.storage.files import Location
from boomgate.storage.table import Table, TableSpec

# Tiered compaction merges this many directories, each covering the same number of batches, into one. After n
# batches there are O(log n) directories, and each row has been rewritten O(log n) times.
FAN_IN = 8


class BatchLedger:
    """Stores one directory per recent batch or compacted batch range. ``combine`` merges rows across batches."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._root = root
        self._spec = spec
        self._combine = combine

    def folder(self, last_batch_id: int) -> Table:
        """Return the table for the batches up to ``last_batch_id`` that no earlier directory covers."""
        spec = replace(
            self._spec,
            name=f"{self._spec.name}/batch_id={last_batch_id}",
            group=self._spec.name,
        )
        return Table(self._spark, self._root, spec)

    def folders(self) -> list[int]:
        dir_names = Location(self._spark, f"{self._root}/{self._spec.name}").names()
        return sorted(int(name.removeprefix("batch_id=")) for name in dir_names)

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its stored rows. Batch IDs must increase; only the latest can be replayed."""
        batch_table = self.folder(batch_id)
        batch_table.recover()
        stored_ids = self.folders()
        if stored_ids and batch_id < stored_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} comes after batch {stored_ids[-1]} of {self._spec.name}."
            )
        compaction_span = max(
            (FAN_IN**power for power in range(1, 22) if batch_id % FAN_IN**power == 0),
            default=0,
        )
        if (
            len(
                ids_to_compact := [
                    stored_id
                    for stored_id in stored_ids
                    if batch_id - compaction_span <= stored_id < batch_id
                ]
            )
            > 1
        ):
            with batch_table.journal.change() as txn:
                self.folder(ids_to_compact[-1]).replace(
                    self._combine(self._rows(ids_to_compact)), change=txn
                )
                for stored_id in ids_to_compact[:-1]:
                    txn.retire(self.folder(stored_id).spec.name)
        batch_table.replace(batch_df)
        return batch_table.contents()

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Return the union of all batch directories, without applying ``combine`` across them."""
        return self._rows(self.folders() or [0], partitions)

    def _rows(
        self, batch_ids: Sequence[int], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        return reduce(
            DataFrame.union,
            [self.folder(batch_id).read(partitions) for batch_id in batch_ids],
        )
