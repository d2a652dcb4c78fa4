"""Queries that run the nightly job or its stages, each against a new warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import wall_clock
from boomgate.jobs import nightly
from boomgate.jobs.extract import extract
from boomgate.jobs.load import load, load_changes
from boomgate.jobs.setup import initialize
from boomgate.jobs.stages import raise_on_failure
from boomgate.jobs.star import load_star
from boomgate.jobs.transform import (
    append_to_silver,
    overwrite_silver,
    transform,
    transform_new_loads,
)
from boomgate.jobs.validate import VALIDATION_REPORT, validate
from boomgate.operators.silver import clean
from boomgate.operators.skew import salted_join
from boomgate.plans import inputs
from boomgate.plans.facts import DAILY_BAR_BREAKDOWN_SQL
from boomgate.plans.layer_sql import (
    DOCUMENT_LAYER_CTES,
    LINE_LAYER_CTES,
    RECORD_LAYER_CTES,
    PARSED_DOCUMENT_CTES,
    layers,
    percent,
)
from boomgate.reports.lineage import compute_gold_totals
from boomgate.sources.datasets import read_dataset
from boomgate.storage.sql import run_statement
from boomgate.storage.warehouse import (
    DAILY_OCCUPANCY,
    DIM_DATE,
    TRIAL_SILVER,
    DIM_VEHICLE,
)


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job on the delivered CSV files and return the stored daily table."""
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    raise_on_failure(nightly.run_nightly(warehouse, landing_dir))
    return inputs.read_stored_daily(warehouse)


MEDALLION_DAILY_RUN_SQL = f"{LINE_LAYER_CTES} SELECT * FROM daily"


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on an initial batch, then an incremental batch, and return the stored daily table."""
    warehouse = inputs.create_warehouse(spark)
    for landing_dir in inputs.land_files_in_two_batches(spark, data_dir):
        raise_on_failure(nightly.run_nightly(warehouse, landing_dir))
    return inputs.read_stored_daily(warehouse)


MEDALLION_INCREMENTAL_RUN_SQL = MEDALLION_DAILY_RUN_SQL


def bronze_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into bronze and return the stored records."""
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    inputs.run_logged_stages(
        warehouse, {nightly.EXTRACT: lambda: extract(warehouse, landing_dir)}
    )
    return inputs.read_flattened_bronze(warehouse)


BRONZE_EXTRACT_SQL = f"{LINE_LAYER_CTES} SELECT * FROM bronze"


def bronze_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract two batches, rerun with no new files, and return row counts by source file and ingestion run."""
    warehouse = inputs.create_warehouse(spark)
    results = []
    for landing_dir in inputs.land_files_in_two_batches(spark, data_dir):
        results.append(extract(warehouse, landing_dir))
    results.append(extract(warehouse, landing_dir))
    load_run_numbers = [
        run_no
        for run_no, result in enumerate(results, 1)
        for _ in result.details["load_ids"]
    ]
    run_number = F.element_at(
        F.lit(load_run_numbers).cast("array<int>"), F.col("load_id")
    ).alias("load_run")
    return (
        warehouse.bronze.read()
        .groupBy("source_file", run_number)
        .agg(F.count("*").alias("registros"))
    )


BRONZE_INCREMENTAL_LOAD_SQL = f"""{LINE_LAYER_CTES},
runs AS (
    SELECT source_file, if(min(delivered_at) < TIMESTAMP '2025-07-01', 1, 2) AS load_run FROM report_lines GROUP BY 1
)
SELECT source_file, load_run, count(*) AS registros FROM bronze JOIN runs USING (source_file) GROUP BY ALL"""


def silver_transform(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Transform the bronze documents and return the stored silver table."""
    documents = inputs.documents(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    inputs.run_logged_stages(
        warehouse,
        {nightly.TRANSFORM: lambda: transform(warehouse, documents, limit=limit)},
    )
    return inputs.flatten_silver(
        (warehouse.silver if limit is None else warehouse.table(TRIAL_SILVER)).read()
    )


SILVER_TRANSFORM_SQL = f"{DOCUMENT_LAYER_CTES} SELECT * FROM silver"


def silver_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial transform on the 500 documents with the lowest IDs."""
    return silver_transform(spark, data_dir, limit=500)


SILVER_TRIAL_RUN_SQL = f"""
WITH {PARSED_DOCUMENT_CTES},
taken AS (FROM parsed SEMI JOIN (FROM bronze_documents ORDER BY bronce_id LIMIT 500) USING (bronce_id)),
{layers("taken")}
SELECT * FROM silver"""


def nightly_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental transforms, the last with no new data, and return each run's validation summary."""
    documents = inputs.documents(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    is_last_batch = F.col("raw_loaded_at") >= wall_clock(
        inputs.NEW_LOAD_FROM + timedelta(days=1)
    )
    for batch_filter in (
        ~inputs.is_new_load(),
        inputs.is_new_load() & ~is_last_batch,
        is_last_batch,
    ):
        warehouse.bronze.adopt(documents.filter(batch_filter))
        transform_new_loads(warehouse)
    transform_new_loads(warehouse)
    return warehouse.validation_summaries.contents()


NIGHTLY_VALIDATION_SUMMARY_SQL = f"""{DOCUMENT_LAYER_CTES},
nights AS (SELECT unnest([1, 2, 3, 4]) AS run_no),
known AS (
    SELECT run_no, s.*, count(*) OVER (PARTITION BY run_no, placa, ts) > 1 AS repeated
    FROM silver s JOIN bronze_documents USING (bronce_id)
    JOIN nights ON run_no > 2 OR raw_loaded_at < DATE '2025-06-30' + run_no
), summed AS (
    SELECT run_no, count(is_valid) AS total_registros, count(*) FILTER (is_valid) AS registros_validos,
           count(*) FILTER (NOT is_valid) AS registros_invalidos,
           coalesce({percent("registros_validos", "total_registros")}, 0) AS porcentaje_validez,
           count(*) FILTER (repeated) AS duplicados_detectados, count(DISTINCT tipo_vehiculo) AS tipos_vehiculo_unicos,
           count(DISTINCT placa) AS placas_unicas, min(fecha)::VARCHAR || ' a ' || max(fecha)::VARCHAR AS rango_fechas
    FROM nights LEFT JOIN known USING (run_no) GROUP BY run_no
)
SELECT *, total_registros - lag(total_registros, 1, 0) OVER (ORDER BY run_no) AS registros_nuevos FROM summed"""


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, load gold from it, and return row counts and totals for the four gold tables."""
    warehouse = inputs.create_warehouse(spark)
    overwrite_silver(warehouse, inputs.records(spark, data_dir))
    inputs.run_logged_stages(warehouse, {nightly.LOAD: lambda: load(warehouse)})
    return compute_gold_totals(warehouse.layers())


GOLD_LOAD_SQL = f"""{RECORD_LAYER_CTES}
SELECT tabla, filas, coalesce(accesses, 0)::BIGINT AS total_accesos, coalesce(events, 0)::BIGINT AS eventos_criticos
FROM (SELECT 'gold_hourly_access', count(*), sum(total_accesos), sum(capacidad_sobrepasada_count) FROM hourly
      UNION ALL
      SELECT 'gold_daily_occupancy', count(*), sum(total_accesos), sum(capacidad_sobrepasada_events) FROM daily
      UNION ALL
      SELECT 'gold_vehicle_summary', count(*), sum(total_accesos), sum(capacidad_sobrepasada_events) FROM summary
      UNION ALL
      SELECT 'gold_time_band_patterns', count(*), sum(total_accesos), sum(capacidad_sobrepasada_events) FROM bands
) measured(tabla, filas, accesses, events)"""


def gold_daily_barrier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load, then query the daily table through the analyst SQL interface."""
    warehouse = inputs.create_warehouse(spark)
    records = inputs.records(spark, data_dir)
    overwrite_silver(warehouse, records.filter(~inputs.is_new_load()))
    load(warehouse)
    append_to_silver(warehouse, clean(records.filter(inputs.is_new_load())))
    load_changes(warehouse)
    return run_statement(
        warehouse,
        f"SELECT {', '.join(DAILY_OCCUPANCY.columns)} FROM {DAILY_OCCUPANCY.name}",
    )


GOLD_DAILY_BARRIER_LOAD_SQL = f"""{RECORD_LAYER_CTES}
SELECT * FROM daily JOIN ({DAILY_BAR_BREAKDOWN_SQL}) USING (fecha, tipo_vehiculo, anio, total_accesos)"""


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return the fact table joined to the vehicle and date dimensions."""
    warehouse = inputs.create_warehouse(spark)
    load_star(
        warehouse,
        inputs.cleaned(spark, data_dir),
        read_dataset(spark, data_dir, "vehicle_catalog"),
    )
    facts_with_dates = warehouse.facts.contents().join(
        warehouse.dates.contents(), "fecha"
    )
    return salted_join(
        facts_with_dates,
        warehouse.vehicles.contents(),
        ["vehiculo_id"],
        "inner",
        spread_by="bronce_id",
    ).select(
        "bronce_id",
        "hora",
        "barra_acceso",
        "capacidad_sobrepasada",
        *DIM_VEHICLE.columns,
        *DIM_DATE.columns,
    )


FACTS_WITHOUT_VEHICLE_IDS_SQL = f"""{RECORD_LAYER_CTES},
passes AS (SELECT s.*, placa_norm FROM silver s JOIN checked USING (bronce_id) WHERE is_valid),
usual AS (
    SELECT DISTINCT ON (placa_norm) placa_norm, tipo_vehiculo AS tipo_habitual
    FROM passes GROUP BY 1, 2 ORDER BY placa_norm, count(*) DESC, tipo_vehiculo
)
SELECT bronce_id, hour(ts)::INTEGER AS hora, barra_acceso, capacidad_sobrepasada, placa_norm, tipo_habitual,
       coalesce(categoria_general, 'Sin categoría') AS categoria_general, min(ts) OVER plate AS primer_acceso,
       max(ts) OVER plate AS ultimo_acceso, ts::DATE AS fecha, dayname(ts) AS dia_semana,
       bool_or(descanso_oficial) OVER date AS descanso_oficial, bool_or(vacacional) OVER date AS vacacional
FROM passes JOIN usual USING (placa_norm) LEFT JOIN vehicle_catalog c ON c.tipo_vehiculo = tipo_habitual
WINDOW plate AS (PARTITION BY placa_norm), date AS (PARTITION BY ts::DATE)"""


def load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the bronze documents and return the stored validation report."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.bronze.adopt(inputs.documents(spark, data_dir))
    if transform(warehouse).processed:
        load(warehouse)
    validate(warehouse)
    return warehouse.table(VALIDATION_REPORT).read()


LOAD_VALIDATION_SQL = f"""{DOCUMENT_LAYER_CTES},
measured(check_name, observed, expected) AS (VALUES
    ('silver_rows', (SELECT count(*) FROM silver), (SELECT count(*) FROM bronze_documents)),
    ('hourly_total', (SELECT sum(total_accesos) FROM hourly),
     (SELECT count(year(fecha) + hora + anio) FROM silver WHERE is_valid)),
    ('daily_total', (SELECT sum(total_accesos) FROM daily), (SELECT sum(total_accesos) FROM hourly)),
    ('summary_total', (SELECT sum(total_accesos) FROM summary), (SELECT count(tipo_vehiculo) FROM silver)),
    ('valid_percent', (SELECT {percent("count(*) FILTER (is_valid)", "count(*)")} FROM silver), 95),
    ('duplicate_percent', (SELECT {percent("count(duplicate_marker)", "count(*)")} FROM silver), 1)
)
SELECT *, CASE check_name WHEN 'valid_percent' THEN observed >= expected
                          WHEN 'duplicate_percent' THEN observed < expected ELSE observed = expected END AS passed
FROM (SELECT check_name, coalesce(observed, 0)::DOUBLE AS observed, coalesce(expected, 0)::DOUBLE AS expected
      FROM measured)"""


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three ETL stages, appending to an existing run log, and return the new entries."""
    landing_dir = inputs.create_landing_folder(spark, data_dir)
    warehouse = inputs.create_warehouse(spark)
    warehouse.run_log.replace(read_dataset(spark, data_dir, "execution_log"))
    stages = {
        nightly.EXTRACT: lambda: extract(warehouse, landing_dir),
        nightly.TRANSFORM: lambda: transform(warehouse),
        nightly.LOAD: lambda: load(warehouse),
    }
    return inputs.run_logged_stages(warehouse, stages).select(
        "task_id",
        "status",
        "records_processed",
        "records_inserted",
        "records_failed",
        F.col("task_duration_seconds").cast("double"),
    )


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse twice to test idempotency and return its vehicle catalog."""
    warehouse = inputs.create_warehouse(spark)
    seed_catalog = read_dataset(spark, data_dir, "vehicle_catalog")
    initialize(warehouse, seed_catalog)
    initialize(warehouse, seed_catalog)
    return warehouse.catalog.contents().drop("tipo_id")


WAREHOUSE_INIT_SQL = """
SELECT tipo_vehiculo, descripcion, categoria_general, es_activo IS NOT FALSE AS es_activo FROM vehicle_catalog"""
