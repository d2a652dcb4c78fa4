"""Detect groups of duplicate accesses across micro-batches.

A duplicate can arrive years after the original, so every (plate, timestamp) key must be retained. That state
grows with the data and is unsuitable for a state store, so it is kept in a Parquet ledger ordered by time.
Each batch reads only the time ranges it overlaps and shuffles only its own keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boomgate.functions.calendar import wall_clock
from boomgate.operators.frames import null_safe_join
from boomgate.operators.silver import DUPLICATE_KEY, parse_times
from boomgate.operators.skew import prefilter_by_keys
from boomgate.storage.silver import MONTH_PARTITIONING
from boomgate.storage.table import Partitioning, TableSpec
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming.runner import StreamOptions, read_landing_stream, start

_GROUP = {
    "placa": "string",
    "ts": "timestamp_ntz",
    "registros": "bigint",
    "primer_bronce_id": "bigint",
    "primera_carga": "timestamp_ntz",
    "ultima_carga": "timestamp_ntz",
}
SIGHTINGS = TableSpec(
    "access_sightings", _GROUP, partitioning=MONTH_PARTITIONING, sorted_by=DUPLICATE_KEY
)
DUPLICATE_GROUPS = TableSpec(
    "duplicate_groups",
    _GROUP,
    key=DUPLICATE_KEY,
    partitioning=Partitioning("ts_year", "coalesce(year(ts), 0)"),
    created_at="detected_at",
)


def _combine(groups: DataFrame) -> DataFrame:
    return groups.groupBy(*DUPLICATE_KEY).agg(
        F.sum("registros").alias("registros"),
        F.min("primer_bronce_id").alias("primer_bronce_id"),
        F.min("primera_carga").alias("primera_carga"),
        F.max("ultima_carga").alias("ultima_carga"),
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[0::2]) | _any_of(conditions[1::2])


def sightings_near(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Read the ledger rows within the batch's timestamp range for each month. Predicate pushdown skips the rest."""
    month_bounds = (
        batch.groupBy(F.expr(MONTH_PARTITIONING.expression))
        .agg(F.min("ts"), F.max("ts"))
        .collect()
    )
    range_filters = [
        F.col("ts").between(*map(wall_clock, bounds)) if month else F.isnull("ts")
        for month, *bounds in month_bounds
    ]
    ledger_df = warehouse.ledger(SIGHTINGS, _combine).read(
        [month for month, *_ in month_bounds]
    )
    return ledger_df.filter(_any_of(range_filters)).select(*_GROUP)


def update_duplicate_groups(
    warehouse: Warehouse, accesses: DataFrame, batch_id: int
) -> None:
    """Record a batch of accesses in the ledger and upsert the affected groups that have two or more records."""
    single_record_groups = accesses.selectExpr(
        *DUPLICATE_KEY,
        "1 AS registros",
        "bronce_id AS primer_bronce_id",
        "raw_loaded_at AS primera_carga",
        "raw_loaded_at AS ultima_carga",
    )
    batch_keys = (
        warehouse.ledger(SIGHTINGS, _combine)
        .record(_combine(single_record_groups), batch_id)
        .select(*DUPLICATE_KEY)
    )
    candidates = prefilter_by_keys(sightings_near(warehouse, batch_keys), batch_keys)
    groups = _combine(
        null_safe_join(candidates, batch_keys, DUPLICATE_KEY, "left_semi")
    )
    warehouse.table(DUPLICATE_GROUPS).upsert(groups.filter("registros > 1"))


def start_duplicate_groups(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Incrementally update the duplicate groups table as raw accesses land."""
    records = parse_times(
        read_landing_stream(warehouse.spark, landing, "access_records", pace)
    )
    accesses = records.select(*DUPLICATE_KEY, "bronce_id", "raw_loaded_at")
    writer = accesses.writeStream.foreachBatch(
        lambda batch, batch_id: update_duplicate_groups(warehouse, batch, batch_id)
    )
    return [start(writer, warehouse, "duplicate_groups", pace)]
