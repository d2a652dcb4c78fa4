"""Read and write operations for tables stored as plain Parquet directories with a declared schema.

Each row is written once, to a staging directory, and committed by moving its file; see ``journal``. Writes that
are passed the same transaction as ``change`` are committed together.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from posixpath import basename

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import utc_now, wall_clock
from boomgate.operators import merge
from boomgate.schemas import to_ddl
from boomgate.storage.files import Location
from boomgate.storage.journal import Transaction, Journal
from boomgate.storage.scratch import Scratch

UPDATED_AT = "updated_at"
# The path of a row's data file, relative to the table directory.
FILE_PATH_COLUMN = "stored_in"
# A table that grows by small appends is compacted once it exceeds this many.
MAX_APPENDS = 32


class IncompleteTableError(RuntimeError):
    """Raised when reading a table whose last commit is still in progress or was interrupted."""


@dataclass(frozen=True)
class Partitioning:
    """A non-null int partition column and the SQL expression that derives it from a row."""

    column: str
    expression: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and layout. Setting ``created_at`` adds that audit column and ``updated_at``.

    Large tables set ``sorted_by`` to range-partition their files on those columns. Files are then evenly sized
    regardless of partition skew, and a filter on the first sort column skips most of them.
    Tables in the same ``group`` share a journal, so they can be updated in one transaction.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None
    created_at: str | None = None
    sorted_by: Sequence[str] = ()
    group: str | None = None

    @property
    def audit_columns(self) -> tuple[str, ...]:
        return (self.created_at, UPDATED_AT) if self.created_at else ()

    @property
    def file_columns(self) -> dict[str, str]:
        return {**self.columns, **dict.fromkeys(self.audit_columns, "timestamp_ntz")}

    @property
    def all_columns(self) -> dict[str, str]:
        return {
            **self.file_columns,
            **({self.partitioning.column: "int"} if self.partitioning else {}),
        }


class Table:
    """A Parquet table defined by ``spec`` and stored under ``root``. A write's input may read from the same table."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.journal = Journal(spark, root, spec.group or spec.name)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read all or selected partitions, listing only their files. A table that was never written reads as empty."""
        if partitions is None:
            return self._scan([self.path])
        return self._scan(
            [f"{self.path}/{self._folder(partition)}" for partition in partitions]
        )

    def contents(self) -> DataFrame:
        """Return all rows without the audit and partition columns."""
        return self.read().select(*self.spec.columns)

    def partitions_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partition values of ``df``, or None if the table is unpartitioned."""
        if not self.spec.partitioning:
            return None
        return sorted(
            row[0]
            for row in df.selectExpr(self.spec.partitioning.expression)
            .distinct()
            .collect()
        )

    def recover(self) -> None:
        """Finish committing a write that was interrupted after staging."""
        self.journal.recover()

    def create(self) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        self.recover()
        if not self.exists():
            with self.journal.change() as txn:
                txn.put(self._stage_empty(txn, whole=True), self.spec.name)

    def replace(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        change: Transaction | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        Set ``arranged`` to skip the shuffle when ``df`` is already range-partitioned in the table's sort order.
        """
        with self._within(change) as change:
            staging_path, row_count = self._stage(df, change, arranged)
            change.put(
                staging_path if row_count else self._stage_empty(change, whole=True),
                self.spec.name,
            )
        return row_count

    def append(self, df: DataFrame, *, change: Transaction | None = None) -> int:
        """Append ``df`` without modifying existing rows, and return the number of rows written."""
        with self._within(change) as change:
            staging_path, row_count = self._stage(df, change)
            for file_path in (
                Location(self.spark, staging_path).parquet_files() if row_count else ()
            ):
                change.put(
                    f"{staging_path}/{file_path}", f"{self.spec.name}/{file_path}"
                )
        return row_count

    def append_row(self, values: Mapping[str, object]) -> None:
        """Append one row and compact if needed. Intended for tables that grow row by row, such as logs."""
        single_row_df = self.spark.range(1, numPartitions=1)
        self.append(
            single_row_df.withColumns(
                {name: F.lit(value) for name, value in values.items()}
            )
        )
        self.pack()

    def rewrite(self, df: DataFrame, partitions: Sequence[int] | None = None) -> None:
        """Overwrite the given partitions with ``df``, or the whole table if ``partitions`` is None."""
        if partitions is None:
            self.replace(df)
            return
        with self.journal.change() as txn:
            staging_path, _ = self._stage(df, txn)
            for partition_dir in map(self._folder, partitions):
                has_rows = Location(
                    self.spark, f"{staging_path}/{partition_dir}"
                ).exists()
                txn.put(
                    (
                        f"{staging_path}/{partition_dir}"
                        if has_rows
                        else self._stage_empty(txn)
                    ),
                    f"{self.spec.name}/{partition_dir}",
                )

    def remove(self, keys_df: DataFrame, *, change: Transaction | None = None) -> None:
        """Delete the rows that match the single-column ``keys_df``, rewriting only the affected files."""
        with self._within(change) as change, Scratch(self.spark) as scratch:
            if self.exists():
                file_keys_df = (
                    self._with_file(self._scan([self.path]))
                    .select(FILE_PATH_COLUMN, *keys_df.columns)
                    .distinct()
                )
                matched_df = scratch.materialize(
                    file_keys_df.join(keys_df, keys_df.columns, "left_semi")
                )
                self._rewrite_files(
                    matched_df,
                    lambda df: df.join(matched_df, matched_df.columns, "left_anti"),
                    change,
                )

    def upsert(self, updates_df: DataFrame, *, delete: Column | None = None) -> None:
        """Insert or update rows by the table's key, rewriting only the affected partitions.

        Updated rows keep their creation timestamp. Updates that satisfy ``delete`` remove the row with their key.
        """
        self.recover()
        updates_df = updates_df.withColumns(self.stamps())
        if not self.exists():
            self.replace(updates_df if delete is None else updates_df.filter(~delete))
            return
        with Scratch(self.spark) as scratch:
            updates_df = scratch.materialize(updates_df)
            partitions = self.partitions_of(updates_df)
            if partitions != []:
                existing_df = self.read(partitions).select(*self.spec.file_columns)
                preserved_columns = self.spec.audit_columns[:1]
                self.rewrite(
                    merge.upsert(
                        existing_df,
                        updates_df,
                        self.spec.key,
                        keep=preserved_columns,
                        delete=delete,
                    ),
                    partitions,
                )

    def pack(self, combine: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Compact the table, applying ``combine``, if its files come from more than ``MAX_APPENDS`` writes."""
        write_ids = {
            basename(file_path).split("-", 2)[2][:36]
            for file_path in Location(self.spark, self.path).parquet_files()
        }
        if len(write_ids) > MAX_APPENDS:
            self.replace(combine(self.read()).hint("rebalance"))

    def stamps(self) -> dict[str, Column]:
        """Return the audit columns, set to the current timestamp."""
        return dict.fromkeys(self.spec.audit_columns, wall_clock(utc_now()))

    def changes_since(self, since: datetime) -> DataFrame:
        """Return all rows, with ``accion`` marking each as inserted, updated or kept since the given time."""
        cutoff = wall_clock(since)
        action = F.when(F.col(self.spec.created_at) >= cutoff, "inserted").when(
            F.col(UPDATED_AT) >= cutoff, "updated"
        )
        return self.read().select(
            *self.spec.columns, action.otherwise("kept").alias("accion")
        )

    def _folder(self, partition: int | str) -> str:
        return f"{self.spec.partitioning.column}={partition}"

    def _within(
        self, change: Transaction | None
    ) -> AbstractContextManager[Transaction]:
        return nullcontext(change) if change else self.journal.change()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not self.journal.is_clear():
            raise IncompleteTableError(
                f"The last write to {self.path} has not finished; run its job again."
            )
        paths = [path for path in paths if Location(self.spark, path).exists()]
        reader = self.spark.read.schema(to_ddl(self.spec.all_columns))
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _with_file(self, scan_df: DataFrame) -> DataFrame:
        partitioning = self.spec.partitioning
        partition_dir = (
            [F.concat(F.lit(self._folder("")), F.col(partitioning.column))]
            if partitioning
            else []
        )
        return scan_df.withColumn(
            FILE_PATH_COLUMN, F.concat_ws("/", *partition_dir, "_metadata.file_name")
        )

    def _rewrite_files(
        self,
        files_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        change: Transaction,
    ) -> None:
        """Rewrite the files in ``files_df``. Collecting their paths is safe: the driver already holds the full listing."""
        if file_paths := [
            row[0] for row in files_df.select(FILE_PATH_COLUMN).distinct().collect()
        ]:
            self.append(
                transform(
                    self._with_file(
                        self._scan(
                            [f"{self.path}/{file_path}" for file_path in file_paths]
                        )
                    )
                ),
                change=change,
            )
            for file_path in file_paths:
                change.retire(f"{self.spec.name}/{file_path}")

    def _stage(
        self, df: DataFrame, change: Transaction, arranged: bool = False
    ) -> tuple[str, int]:
        """Write ``df`` to staging with the declared types and partitioning, adding any missing audit columns."""
        missing_audit_columns = {
            name: timestamp
            for name, timestamp in self.stamps().items()
            if name not in df.columns
        }
        select_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.spec.file_columns.items()
        ]
        partition_columns = (
            [self.spec.partitioning.column] if self.spec.partitioning else []
        )
        select_exprs += [
            f"{self.spec.partitioning.expression} AS {name}"
            for name in partition_columns
        ]
        df = df.withColumns(missing_audit_columns).selectExpr(*select_exprs)
        if partition_columns:
            if not arranged:
                sort_columns = self.spec.sorted_by
                df = (
                    df.repartitionByRange(*partition_columns, *sort_columns)
                    if sort_columns
                    else df.hint("rebalance", *partition_columns)
                )
            df = df.sortWithinPartitions(*partition_columns, *self.spec.sorted_by[:1])
        staging_path = change.new_folder()
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            staging_path, partitionBy=partition_columns or None
        )
        return staging_path, observation.get["rows"]

    def _stage_empty(self, change: Transaction, *, whole: bool = False) -> str:
        """Stage an empty partition or whole table with a schema-only file, so that any Parquet reader can open it."""
        staging_path = change.new_folder()
        output_path = (
            f"{staging_path}/{self._folder(0)}"
            if whole and self.spec.partitioning
            else staging_path
        )
        select_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.spec.file_columns.items()
        ]
        self.spark.range(0).selectExpr(*select_exprs).write.parquet(output_path)
        return staging_path
