"""Running access counts, upserted into tables after every micro-batch.

State holds one row per clock hour and access type, regardless of the number of accesses. Batches emit
updated totals rather than increments, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boomgate.functions import alerts
from boomgate.functions.calendar import clock_hour, epoch_hour_to_timestamp
from boomgate.jobs.upserts import upsert_load
from boomgate.operators.silver import clean
from boomgate.schemas import CLEANED_SCHEMA, LINEAGE_SCHEMA
from boomgate.storage.table import Partitioning, TableSpec
from boomgate.storage.warehouse import DAILY_OCCUPANCY, HOURLY_ACCESS, Warehouse
from boomgate.streaming.runner import (
    StreamOptions,
    read_landing_stream,
    start,
    start_aggregation_stream,
)

MAX_LATENESS_HOURS = 48

_HOURLY_KEY_COLUMNS = {"inicio": "timestamp_ntz", "tipo_vehiculo": "string"}
_YEAR_PARTITIONING = Partitioning("inicio_year", "year(inicio)")

LIVE_HOURLY_ACCESS = TableSpec(
    "live_hourly_access",
    {
        **_HOURLY_KEY_COLUMNS,
        "total_accesos": "bigint",
        "capacidad_sobrepasada_count": "bigint",
    },
    key=tuple(_HOURLY_KEY_COLUMNS),
    partitioning=_YEAR_PARTITIONING,
    created_at="calculated_at",
)
HOURLY_SUBTOTALS = TableSpec("live_hourly_subtotals", LIVE_HOURLY_ACCESS.columns)
UNTIMELY_ACCESSES = TableSpec("untimely_accesses", CLEANED_SCHEMA | LINEAGE_SCHEMA)
CAPACITY_ALERTS = TableSpec(
    "capacity_alerts",
    {
        **_HOURLY_KEY_COLUMNS,
        "total_accesos": "bigint",
        "eventos_criticos": "bigint",
        "primer_evento": "timestamp_ntz",
        "nivel_alerta": "string",
    },
    key=tuple(_HOURLY_KEY_COLUMNS),
    partitioning=_YEAR_PARTITIONING,
    created_at="raised_at",
)


def _read_valid_accesses(
    warehouse: Warehouse, landing: str, pace: StreamOptions
) -> DataFrame:
    return clean(
        read_landing_stream(warehouse.spark, landing, "access_records", pace)
    ).filter("is_valid")


def _aggregate_hourly_subtotals(subtotals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_accesos", "capacidad_sobrepasada_count")
    ]
    return subtotals.groupBy(*_HOURLY_KEY_COLUMNS).agg(*sum_exprs)


def start_hourly_access(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Count valid accesses loaded 0 to 48 hours after their event time, per hour and vehicle type.

    Valid accesses outside that window go to ``UNTIMELY_ACCESSES``. Lateness is based on each record's load time, so
    results do not depend on batch boundaries or file order. No state is held in memory, and each batch reads only
    the stored subtotals within its own time range.
    """
    accesses = _read_valid_accesses(warehouse, landing, pace)
    is_on_time = F.expr(
        f"raw_loaded_at BETWEEN ts AND ts + INTERVAL {MAX_LATENESS_HOURS} HOURS"
    )
    ledger = warehouse.ledger(HOURLY_SUBTOTALS, _aggregate_hourly_subtotals)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = ledger.record(
            _aggregate_hourly_subtotals(batch_df), batch_id
        ).select(*_HOURLY_KEY_COLUMNS)
        in_batch_range = F.col("inicio").between(
            *batch_keys.selectExpr("string(min(inicio))", "string(max(inicio))").first()
        )
        subtotals = (
            ledger.read()
            .filter(in_batch_range)
            .join(batch_keys, list(_HOURLY_KEY_COLUMNS))
        )
        warehouse.table(LIVE_HOURLY_ACCESS).upsert(
            _aggregate_hourly_subtotals(subtotals)
        )

    on_time_df = accesses.filter(is_on_time).select(
        epoch_hour_to_timestamp(clock_hour("ts")).alias("inicio"),
        "tipo_vehiculo",
        F.lit(1).alias("total_accesos"),
        F.col("capacidad_sobrepasada").cast("int").alias("capacidad_sobrepasada_count"),
    )
    untimely_writer = (
        accesses.filter(~is_on_time)
        .select(*UNTIMELY_ACCESSES.columns)
        .writeStream.format("parquet")
    )
    return [
        start(
            on_time_df.writeStream.foreachBatch(upsert_batch),
            warehouse,
            "hourly_subtotals",
            pace,
        ),
        start(
            untimely_writer.option("path", warehouse.table(UNTIMELY_ACCESSES).path),
            warehouse,
            "untimely_accesses",
            pace,
        ),
    ]


def start_daily_occupancy(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Incrementally update the hourly and daily gold tables, replacing the batch load. There is no lateness limit."""

    def upsert_batch(accesses: DataFrame, batch_id: int) -> None:
        upsert_load(warehouse, accesses, batch_id, HOURLY_ACCESS, DAILY_OCCUPANCY)

    writer = (
        _read_valid_accesses(warehouse, landing, pace)
        .drop("foto", "source_file")
        .writeStream
    )
    return [start(writer.foreachBatch(upsert_batch), warehouse, "daily_tallies", pace)]


def start_capacity_alerts(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Raise an alert as soon as an hour is over capacity or has high traffic, and update it as more records arrive."""
    is_over_capacity = F.col("capacidad_sobrepasada")
    alerts_df = (
        _read_valid_accesses(warehouse, landing, pace)
        .groupBy(clock_hour("ts").alias("hour"), "tipo_vehiculo")
        .agg(
            F.count("*").alias("total_accesos"),
            F.count_if(is_over_capacity).alias("eventos_criticos"),
            F.min(F.when(is_over_capacity, F.col("ts"))).alias("primer_evento"),
        )
        .withColumn("inicio", epoch_hour_to_timestamp("hour"))
        .withColumn(
            "nivel_alerta",
            alerts.alert_level(F.col("total_accesos"), F.col("eventos_criticos")),
        )
        .filter(F.col("nivel_alerta") != alerts.LOW)
    )
    return [
        start_aggregation_stream(
            alerts_df,
            warehouse.table(CAPACITY_ALERTS).upsert,
            warehouse,
            "capacity_alerts",
            pace,
        )
    ]
