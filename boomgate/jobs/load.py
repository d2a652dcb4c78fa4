"""Load stage: aggregate silver into the four gold tables, as a full refresh or incrementally."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.operators import gold, merge
from boomgate.session import run_concurrently
from boomgate.storage.scratch import Scratch
from boomgate.storage.table import Table
from boomgate.storage.warehouse import (
    TIME_BAND_PATTERNS,
    DAILY_OCCUPANCY,
    HOURLY_ACCESS,
    VEHICLE_SUMMARY,
    Warehouse,
)

# Maps each gold table to the function that builds it from pre-aggregated access counts.
GOLD_AGGREGATORS = {
    HOURLY_ACCESS.name: gold.hours_of,
    DAILY_OCCUPANCY.name: gold.days_of,
    VEHICLE_SUMMARY.name: gold.vehicles_of,
    TIME_BAND_PATTERNS.name: lambda tallies: gold.time_band_patterns(
        gold.hours_of(tallies)
    ),
}
_MONTH_KEY_EXPR = "year(fecha) * 100 + month(fecha)"


def load(warehouse: Warehouse) -> StageResult:
    """Rebuild all gold tables from a single scan of the stored silver table."""
    silver = warehouse.silver
    silver.recover()
    if not silver.exists():
        raise FileNotFoundError(f"No silver table at {silver.path}")
    # Commit the access counts last, since their presence tells later loads that gold reflects them.
    with silver.journal.change() as transaction:
        staging_path = transaction.new_folder()
        counts_df = gold.aggregate_access_counts(silver.read())
        counts_df.write.parquet(staging_path)
        staged_counts_df = warehouse.spark.read.schema(counts_df.schema).parquet(
            staging_path
        )
        tables = {table.spec.name: table for table in warehouse.gold}
        write_tasks = {
            name: partial(table.replace, GOLD_AGGREGATORS[name](staged_counts_df))
            for name, table in tables.items()
        }
        row_counts = run_concurrently(
            warehouse.spark,
            write_tasks | {"accesses": partial(_count_accesses, staged_counts_df)},
        )
        transaction.put(staging_path, silver.counted.spec.name)
        transaction.retire(silver.uncounted.spec.name)
    return StageResult(
        SUCCESS,
        processed=row_counts.pop("accesses"),
        inserted=sum(row_counts.values()),
        failed=0,
        details=row_counts,
    )


def load_changes(warehouse: Warehouse) -> StageResult:
    """Incrementally update gold from pre-aggregated access counts, without scanning silver.

    Falls back to a full refresh after silver is rebuilt. ``processed`` counts the accesses added to or removed
    from silver, and ``inserted`` counts the gold rows that changed.
    """
    silver = warehouse.silver
    silver.recover()
    if not silver.counted.exists():
        return load(warehouse)
    if not silver.uncounted.exists():
        return StageResult(SUCCESS, processed=0, inserted=0, failed=0)
    deltas_df = silver.uncounted.read()
    counts_df = silver.counted.read().union(deltas_df)
    affected_months = [
        row[0]
        for row in gold.filter_countable_accesses(deltas_df)
        .selectExpr(_MONTH_KEY_EXPR)
        .distinct()
        .collect()
    ]

    def sync_and_count_changes(table: Table) -> int:
        with Scratch(warehouse.spark) as scratch:
            months = affected_months if "fecha" in table.spec.key else None
            return sync_gold_table(
                table, GOLD_AGGREGATORS[table.spec.name](counts_df), scratch, months
            ).count()

    write_tasks = {
        table.spec.name: partial(sync_and_count_changes, table)
        for table in warehouse.gold
    }
    row_counts = run_concurrently(
        warehouse.spark, write_tasks | {"accesses": partial(_count_accesses, deltas_df)}
    )
    with silver.journal.change() as transaction:
        silver.counted.append(gold.add_up(deltas_df), change=transaction)
        transaction.retire(silver.uncounted.spec.name)
    return StageResult(
        SUCCESS,
        processed=row_counts.pop("accesses"),
        inserted=sum(row_counts.values()),
        failed=0,
        details=row_counts,
    )


def _count_accesses(tallies: DataFrame) -> int:
    return tallies.agg(F.zeroifnull(F.sum(F.abs("total_accesos")))).first()[0]


def sync_gold_table(
    table: Table,
    source_df: DataFrame,
    scratch: Scratch,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Sync a gold table to ``source_df``, optionally limited to ``months``, changing only rows that differ.

    Returns the applied inserts, updates and deletes in ``merge.diff`` format, materialized in ``scratch``.
    """
    table.recover()
    month_filter = (
        F.lit(True) if months is None else F.expr(_MONTH_KEY_EXPR).isin(*months)
    )
    changes_df = scratch.materialize(
        merge.diff(
            table.read().filter(month_filter),
            source_df.filter(month_filter),
            table.spec.key,
        )
    )
    table.upsert(changes_df.drop("old"), delete=F.col("accion") == "deleted")
    return changes_df
