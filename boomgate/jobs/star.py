"""Publish the star schema's fact and dimension tables for dashboards."""

from functools import partial

from pyspark.sql import DataFrame

from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.operators import star
from boomgate.session import run_concurrently
from boomgate.storage.scratch import Scratch
from boomgate.storage.warehouse import Warehouse


def load_star(
    warehouse: Warehouse, silver_df: DataFrame, catalog_df: DataFrame
) -> StageResult:
    """Atomically overwrite the fact table and both dimensions, so facts never reference ids from another load."""
    with Scratch(warehouse.spark) as scratch, warehouse.facts.journal.change() as txn:
        vehicle_dim_df = scratch.materialize(
            star.build_vehicle_dimension(silver_df, catalog_df)
        )
        dfs_by_table = {
            warehouse.vehicles: vehicle_dim_df,
            warehouse.dates: star.build_date_dimension(silver_df),
            warehouse.facts: star.build_access_facts(silver_df, vehicle_dim_df),
        }
        writes = {
            table.spec.name: partial(table.replace, df, change=txn)
            for table, df in dfs_by_table.items()
        }
        row_counts = run_concurrently(warehouse.spark, writes)
    return StageResult(
        SUCCESS,
        row_counts[warehouse.facts.spec.name],
        sum(row_counts.values()),
        0,
        details=row_counts,
    )
