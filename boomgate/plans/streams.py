"""Streaming job queries. Each replays its input in two batches and restarts the job between them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from boomgate.operators.silver import format_validation_errors
from boomgate.plans import inputs
from boomgate.plans.layer_sql import (
    DOCUMENT_LAYER_CTES,
    LINE_LAYER_CTES,
    RECORD_LAYER_CTES,
    alert,
)
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming import counts, duplicates, ingest
from boomgate.streaming.replay import StartStreams, split_into_batches, replay_batches
from boomgate.streaming.runner import await_all


def _replay_as_stream(
    df: DataFrame,
    start_streams: StartStreams,
    batches: Iterable[DataFrame] | None = None,
) -> Warehouse:
    warehouse = inputs.create_warehouse(df.sparkSession)
    landing_dir = inputs.new_folder(df.sparkSession, "landing")
    replay_batches(
        batches or split_into_batches(df, "raw_loaded_at", "bronce_id"),
        warehouse,
        landing_dir,
        start_streams,
    )
    return warehouse


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into bronze in order of arrival; return the stored records."""
    landing_dir = inputs.new_folder(spark, "landing")
    warehouse = inputs.create_warehouse(spark)
    archive = inputs.read_archive(spark, data_dir)
    for batch in split_into_batches(archive.parts, "arrived_at", "source_file"):
        archive.unpack(landing_dir, batch)
        await_all(ingest.start_bronze_ingest(warehouse, landing_dir))
    return inputs.read_flattened_bronze(warehouse)


STREAM_BRONZE_INGEST_SQL = f"{LINE_LAYER_CTES} SELECT * FROM bronze"


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze documents as a stream; return the stored accesses."""
    warehouse = _replay_as_stream(
        inputs.documents(spark, data_dir), ingest.start_silver_clean
    )
    return format_validation_errors(ingest.streamed_silver(warehouse))


STREAM_SILVER_CLEAN_SQL = (
    f"{DOCUMENT_LAYER_CTES} SELECT * EXCLUDE (duplicate_marker) FROM silver"
)


def stream_silver_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the older documents and then the new load into silver, updating duplicate markers; return silver."""
    documents = inputs.documents(spark, data_dir)
    loads = [
        documents.filter(~inputs.is_new_load()),
        documents.filter(inputs.is_new_load()),
    ]
    batches = None if any(load.isEmpty() for load in loads) else loads
    return inputs.flatten_silver(
        _replay_as_stream(documents, ingest.start_silver_table, batches).silver.read()
    )


STREAM_SILVER_DUPLICATES_SQL = f"{DOCUMENT_LAYER_CTES} SELECT * FROM silver"


def stream_hourly_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts per hour and vehicle type for accesses loaded within 48 hours."""
    warehouse = _replay_as_stream(
        inputs.records(spark, data_dir), counts.start_hourly_access
    )
    return warehouse.table(counts.LIVE_HOURLY_ACCESS).contents()


STREAM_HOURLY_ACCESS_SQL = f"""{RECORD_LAYER_CTES}
SELECT date_trunc('hour', ts) AS inicio, s.tipo_vehiculo, count(*) AS total_accesos,
       count(*) FILTER (s.capacidad_sobrepasada) AS capacidad_sobrepasada_count
FROM silver s JOIN access_records USING (bronce_id)
WHERE is_valid AND ts <= raw_loaded_at AND ts >= raw_loaded_at - INTERVAL 2 DAY GROUP BY 1, 2"""


def stream_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily gold table from a stream, including all late-arriving records."""
    return inputs.read_stored_daily(
        _replay_as_stream(inputs.records(spark, data_dir), counts.start_daily_occupancy)
    )


STREAM_DAILY_OCCUPANCY_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM daily"


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and update alerts for over-capacity and high-traffic hours; return the final alert table."""
    warehouse = _replay_as_stream(
        inputs.records(spark, data_dir), counts.start_capacity_alerts
    )
    return warehouse.table(counts.CAPACITY_ALERTS).contents()


STREAM_CAPACITY_ALERTS_SQL = f"""{RECORD_LAYER_CTES}
SELECT date_trunc('hour', ts) AS inicio, tipo_vehiculo, count(*) AS total_accesos,
       count(*) FILTER (capacidad_sobrepasada) AS eventos_criticos,
       min(ts) FILTER (capacidad_sobrepasada) AS primer_evento, {alert("eventos_criticos")} AS nivel_alerta
FROM silver WHERE is_valid GROUP BY 1, 2 HAVING eventos_criticos > 0 OR total_accesos > 30"""


def stream_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate accesses in a stream, within and across loads; return the stored duplicate groups."""
    warehouse = _replay_as_stream(
        inputs.records(spark, data_dir), duplicates.start_duplicate_groups
    )
    return warehouse.table(duplicates.DUPLICATE_GROUPS).contents()


STREAM_DUPLICATE_GROUPS_SQL = f"""{RECORD_LAYER_CTES}
SELECT placa, ts, count(*) AS registros, min(bronce_id) AS primer_bronce_id, min(raw_loaded_at) AS primera_carga,
       max(raw_loaded_at) AS ultima_carga
FROM checked GROUP BY 1, 2 HAVING registros > 1"""
