"""Incrementally upsert gold tables one load at a time, without a silver table.

Each load is aggregated into access counts, which are stored by load id. The affected gold rows are then recomputed
from the counts of all loads and upserted. Peaks, averages and distinct day counts therefore stay correct for
late-arriving records, and rerunning the latest load leaves the counts unchanged.

Intended for append-only feeds. If there is a silver table, use ``load_changes`` instead.
"""

from functools import partial

from pyspark.sql import DataFrame

from boomgate.jobs.load import GOLD_AGGREGATORS
from boomgate.operators import gold
from boomgate.session import run_concurrently
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse

LOAD_COUNTS = TableSpec("load_tallies", gold.ACCESS_COUNT_COLUMNS)


def upsert_load(
    warehouse: Warehouse, accesses_df: DataFrame, load_id: int, *table_specs: TableSpec
) -> None:
    """Aggregate one load of cleaned accesses and upsert it into the hourly, daily or summary tables.

    Load ids must be increasing. Gold rows that the load doesn't affect are left unchanged.
    """
    ledger = warehouse.ledger(LOAD_COUNTS, gold.add_up)
    counts_df = ledger.record(gold.aggregate_access_counts(accesses_df), load_id)
    upserts = {}
    for spec in table_specs:
        affected_keys_df = (
            (
                gold.filter_countable_accesses(counts_df)
                if "fecha" in spec.key
                else counts_df
            )
            .select(*spec.key)
            .distinct()
        )
        updates_df = GOLD_AGGREGATORS[spec.name](
            ledger.read().join(affected_keys_df, list(spec.key))
        )
        upserts[spec.name] = partial(warehouse.table(spec).upsert, updates_df)
    run_concurrently(warehouse.spark, upserts)
