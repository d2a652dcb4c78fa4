"""Merge-on-read silver table: row-level changes do not rewrite the data files.

Late-arriving duplicates, corrections and deletes are appended to a narrow amendments table and applied at read
time. Compaction merges them into the data files once enough accumulate. Each change is stored with its signed
count deltas, so gold can be updated incrementally without rescanning silver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boomgate import schemas
from boomgate.operators import gold
from boomgate.storage.journal import Transaction
from boomgate.storage.table import (
    FILE_PATH_COLUMN,
    UPDATED_AT,
    Partitioning,
    Table,
    TableSpec,
)

# Duplicates share a timestamp, so they always fall in the same month partition. Partition 0 holds
# accesses with a null timestamp. The anio column is not used because it can hold any number.
MONTH_PARTITIONING = Partitioning("ts_month", "coalesce(year(ts) * 100 + month(ts), 0)")
# File path and row index uniquely identify a stored row, even one without an id.
ROW_LOCATION_KEY = [FILE_PATH_COLUMN, "stored_at"]
# Compaction threshold that keeps the amendments small enough for readers to broadcast.
MAX_AMENDMENTS = 2_000_000

SILVER_SPEC = TableSpec(
    "silver_access",
    {**schemas.SILVER_SCHEMA, **schemas.CORRECTION_METADATA_SCHEMA},
    partitioning=MONTH_PARTITIONING,
    created_at="processed_at",
    sorted_by=("ts", "bronce_id"),
)
_AMENDABLE_COLUMNS = {
    "bronce_id": "bigint",
    "duplicate_marker": "string",
    UPDATED_AT: "timestamp_ntz",
}
AMENDMENTS_SPEC = TableSpec(
    "silver_amendments",
    {
        FILE_PATH_COLUMN: "string",
        "stored_at": "bigint",
        **_AMENDABLE_COLUMNS,
        "removed": "boolean",
    },
    group=SILVER_SPEC.name,
)
# Counts already applied to gold, and pending deltas from later silver changes. They sum to silver's current counts.
APPLIED_COUNTS_SPEC = TableSpec(
    "counted_tallies", gold.ACCESS_COUNT_COLUMNS, group=SILVER_SPEC.name
)
PENDING_COUNTS_SPEC = TableSpec(
    "uncounted_tallies", gold.ACCESS_COUNT_COLUMNS, group=SILVER_SPEC.name
)


def _get_latest_amendments(amendments: DataFrame) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy(*ROW_LOCATION_KEY).orderBy(F.desc(UPDATED_AT))
    )
    return amendments.withColumn("age", row_num).filter("age = 1").drop("age")


class SilverTable(Table):
    """The silver table and its auxiliary tables. They share one journal, so changes across them are atomic."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SILVER_SPEC)
        self.amendments = Table(spark, root, AMENDMENTS_SPEC)
        self.counted = Table(spark, root, APPLIED_COUNTS_SPEC)
        self.uncounted = Table(spark, root, PENDING_COUNTS_SPEC)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        return self.located(partitions).select(*self.spec.all_columns)

    def located(self, months: Sequence[int] | None = None) -> DataFrame:
        """Return the current rows with the ``ROW_LOCATION_KEY`` columns needed to amend them."""
        return self._amended(self._with_file(super().read(months)))

    def ids_between(self, min_id: int | None, max_id: int | None) -> DataFrame:
        """Return the stored ``bronce_id`` values in an inclusive range.

        Ids increase with each load, so Parquet predicate pushdown skips nearly all files.
        """
        in_range_df = self._with_file(super().read()).filter(
            F.col("bronce_id").between(min_id, max_id)
        )
        return self._amended(in_range_df).select("bronce_id").dropna()

    def replace(
        self,
        df: DataFrame,
        *,
        arranged: bool = False,
        change: Transaction | None = None,
    ) -> int:
        with self._within(change) as change:
            for aux_spec in (AMENDMENTS_SPEC, APPLIED_COUNTS_SPEC, PENDING_COUNTS_SPEC):
                change.retire(aux_spec.name)
            return super().replace(df, arranged=arranged, change=change)

    def amend(self, df: DataFrame, *, change: Transaction | None = None) -> int:
        """Record the given id and duplicate marker for rows from ``located``, or a delete where ``removed`` is true."""
        next_updated_at = F.greatest(
            self.stamps()[UPDATED_AT], F.expr(f"{UPDATED_AT} + INTERVAL 1 MICROSECOND")
        )
        return self.amendments.append(
            df.withColumn(UPDATED_AT, next_updated_at).hint("rebalance"), change=change
        )

    def tidy(self) -> None:
        """Compact the auxiliary tables to limit their size and file count. Cheap when no compaction is needed."""
        if self.amendments.exists() and self.amendments.read().count() > MAX_AMENDMENTS:
            self.compact()
        self.amendments.pack(_get_latest_amendments)
        self.counted.pack(gold.add_up)
        self.uncounted.pack()

    def compact(self) -> None:
        """Merge the amendments into the affected data files, so any Parquet reader sees the current rows."""
        with self.journal.change() as change:
            self._rewrite_files(self.amendments.read(), self._amended, change)
            change.retire(AMENDMENTS_SPEC.name)

    def _amended(self, scan_df: DataFrame) -> DataFrame:
        base_df = scan_df.withColumn("stored_at", F.col("_metadata.row_index"))
        if not self.amendments.exists():
            return base_df
        amendments_df = self.amendments.read()
        latest_df = _get_latest_amendments(amendments_df).select(
            *ROW_LOCATION_KEY,
            F.struct(*_AMENDABLE_COLUMNS, "removed").alias("amendment"),
        )
        joined_df = base_df.join(
            (
                F.broadcast(latest_df)
                if amendments_df.count() <= MAX_AMENDMENTS
                else latest_df
            ),
            ROW_LOCATION_KEY,
            "left",
        )
        amended_columns = {
            name: F.expr(f"IF(amendment IS NULL, {name}, amendment.{name})")
            for name in _AMENDABLE_COLUMNS
        }
        return (
            joined_df.filter("amendment.removed IS NOT TRUE")
            .withColumns(amended_columns)
            .drop("amendment")
        )
