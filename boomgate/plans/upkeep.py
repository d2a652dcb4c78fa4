"""Table maintenance queries: incremental loads, corrections, deletions and constraint enforcement.

Each query seeds a new warehouse with an initial state, applies the change and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import utc_now
from boomgate.jobs import load
from boomgate.jobs.corrections import HISTORY, merge_corrections, write_history
from boomgate.jobs.deletions import delete_documents, withdraw_files
from boomgate.jobs.quarantine import REJECTED, enforce_constraints
from boomgate.jobs.setup import add_observed_types_to_catalog
from boomgate.jobs.transform import append_to_silver, overwrite_silver, transform
from boomgate.jobs.upserts import upsert_load
from boomgate.operators import corrections, gold
from boomgate.operators.silver import clean
from boomgate.plans import inputs
from boomgate.plans.layer_sql import (
    FIELDS,
    NEW_LOAD_PREDICATE,
    DOCUMENT_LAYER_CTES,
    RECORD_LAYER_CTES,
    PARSED_DOCUMENT_CTES,
    layers,
)
from boomgate.schemas import SILVER_SCHEMA
from boomgate.sources.datasets import read_dataset
from boomgate.storage.scratch import Scratch
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import DAILY_OCCUPANCY, HOURLY_ACCESS, VEHICLE_SUMMARY


def _read_year_consistent_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accesses whose ``anio`` matches their date, so date and vehicle type uniquely identify a gold row."""
    return inputs.cleaned(spark, data_dir).filter("anio = year(fecha)")


def _upsert_new_load(table_spec: TableSpec, accesses: DataFrame) -> DataFrame:
    warehouse = inputs.create_warehouse(accesses.sparkSession)
    upsert_load(warehouse, accesses.filter(~inputs.is_new_load()), 1, table_spec)
    baseline_ts = utc_now()
    upsert_load(warehouse, accesses.filter(inputs.is_new_load()), 2, table_spec)
    return warehouse.table(table_spec).changes_since(baseline_ts)


def _upsert_sql(table: str, join_keys: str, condition: str) -> str:
    return f"""{RECORD_LAYER_CTES},
{layers(f"(FROM access_records WHERE NOT {NEW_LOAD_PREDICATE})", "old_")},
{layers(f"(FROM access_records WHERE {NEW_LOAD_PREDICATE})", "new_")}
SELECT a.*, CASE WHEN n.total_accesos IS NULL THEN 'kept' WHEN o.total_accesos IS NULL THEN 'inserted'
                 ELSE 'updated' END AS accion
FROM {table} a LEFT JOIN old_{table} o USING ({join_keys}) LEFT JOIN new_{table} n USING ({join_keys}) WHERE {condition}"""


def gold_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hours affected by the new load into the hourly table."""
    return _upsert_new_load(
        HOURLY_ACCESS, _read_year_consistent_accesses(spark, data_dir)
    )


GOLD_HOURLY_UPSERT_SQL = _upsert_sql(
    "hourly", "fecha, hora, tipo_vehiculo, anio", "a.anio = year(a.fecha)"
)


def gold_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the days affected by the new load, recomputing averages and peaks over the full day."""
    return _upsert_new_load(
        DAILY_OCCUPANCY, _read_year_consistent_accesses(spark, data_dir)
    ).drop(gold.BARRIER_COUNTS_COLUMN)


GOLD_DAILY_UPSERT_SQL = _upsert_sql(
    "daily", "fecha, tipo_vehiculo, anio", "a.anio = year(a.fecha)"
)


def gold_vehicle_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert summary rows for the vehicle types in the new load."""
    return _upsert_new_load(VEHICLE_SUMMARY, inputs.cleaned(spark, data_dir))


GOLD_VEHICLE_SUMMARY_UPSERT_SQL = _upsert_sql("summary", "tipo_vehiculo", "true")


def catalog_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert newly observed vehicle types into the catalog, leaving existing entries unchanged."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.catalog.replace(read_dataset(spark, data_dir, "vehicle_catalog"))
    baseline_ts = utc_now()
    add_observed_types_to_catalog(warehouse, inputs.cleaned(spark, data_dir))
    return (
        warehouse.catalog.changes_since(baseline_ts)
        .withColumn("inserted", F.col("accion") == "inserted")
        .drop("accion")
    )


def silver_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new load to the silver table and flag existing rows that become duplicates."""
    warehouse = inputs.create_warehouse(spark)
    records = inputs.records(spark, data_dir)
    overwrite_silver(warehouse, records.filter(~inputs.is_new_load()))
    baseline_ts = utc_now()
    append_to_silver(warehouse, clean(records.filter(inputs.is_new_load())))
    return inputs.flatten_silver(warehouse.silver.changes_since(baseline_ts), "accion")


SILVER_INCREMENTAL_APPEND_SQL = f"""{RECORD_LAYER_CTES}, {layers(f"(FROM access_records WHERE NOT {NEW_LOAD_PREDICATE})", "old_")}
SELECT s.*, CASE WHEN o.is_valid IS NULL THEN 'inserted'
                 WHEN s.duplicate_marker IS DISTINCT FROM o.duplicate_marker THEN 'updated' ELSE 'kept' END AS accion
FROM silver s LEFT JOIN old_silver o USING (bronce_id)"""


def silver_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest correction for each access into the silver table."""
    warehouse = inputs.create_warehouse(spark)
    overwrite_silver(warehouse, inputs.records(spark, data_dir))
    merge_corrections(warehouse, read_dataset(spark, data_dir, "access_corrections"))
    return inputs.flatten_silver(warehouse.silver.read(), "correction_id")


_VERSIONS_CTE = f"""
versions AS (
    SELECT *, (row_number() OVER history)::INTEGER AS version_no, lead(valid_from) OVER history AS valid_to
    FROM (SELECT bronce_id, NULL::BIGINT AS correction_id, raw_loaded_at AS valid_from, {FIELDS} FROM access_records
          UNION
          SELECT bronce_id, correction_id, corrected_at, {FIELDS}
          FROM access_corrections SEMI JOIN access_records USING (bronce_id))
    WINDOW history AS (PARTITION BY bronce_id ORDER BY correction_id IS NOT NULL, valid_from, correction_id)
)"""
_CORRECTED_LAYER_CTES = f"{_VERSIONS_CTE}, in_force AS (FROM versions WHERE valid_to IS NULL), {layers('in_force', 'corrected_')}"

SILVER_CORRECTIONS_MERGE_SQL = f"""
WITH {_CORRECTED_LAYER_CTES} SELECT s.*, correction_id FROM corrected_silver s JOIN in_force USING (bronce_id)"""


def gold_corrections_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrections to the hourly table; return the inserts, updates and deletes."""
    warehouse = inputs.create_warehouse(spark)
    records = inputs.records(spark, data_dir)
    scratch = Scratch(spark)
    old_counts = scratch.materialize(gold.aggregate_access_counts(clean(records)))
    warehouse.hourly.replace(gold.hours_of(old_counts))
    latest_corrections = corrections.get_latest_corrections(
        read_dataset(spark, data_dir, "access_corrections")
    )
    corrected = scratch.materialize(
        latest_corrections.join(
            records.selectExpr("bronce_id", "struct(*) AS old"), "bronce_id"
        )
    )
    new_counts = old_counts.union(
        gold.aggregate_access_counts(clean(corrected.select("old.*")), sign=-1)
    ).union(gold.aggregate_access_counts(clean(corrected)))
    changes = load.sync_gold_table(warehouse.hourly, gold.hours_of(new_counts), scratch)
    return changes.select(
        *HOURLY_ACCESS.columns,
        F.col("old.total_accesos").alias("total_anterior"),
        "accion",
    )


GOLD_CORRECTIONS_REFRESH_SQL = f"""{RECORD_LAYER_CTES}, {_CORRECTED_LAYER_CTES}
SELECT fecha, hora, tipo_vehiculo, anio, a.total_accesos, a.capacidad_sobrepasada_count, a.descanso_oficial,
       a.vacacional, b.total_accesos AS total_anterior,
       if(b.total_accesos IS NULL, 'inserted', if(a.total_accesos IS NULL, 'deleted', 'updated')) AS accion
FROM (FROM corrected_hourly EXCEPT FROM hourly) a
FULL JOIN (FROM hourly EXCEPT FROM corrected_hourly) b USING (fecha, hora, tipo_vehiculo, anio)"""


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each access with its validity interval (SCD Type 2)."""
    warehouse = inputs.create_warehouse(spark)
    write_history(
        warehouse,
        inputs.records(spark, data_dir),
        read_dataset(spark, data_dir, "access_corrections"),
    )
    return warehouse.table(HISTORY).read()


SILVER_VERSION_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE}, {layers("(SELECT * REPLACE ([bronce_id, version_no] AS bronce_id) FROM versions)")}
SELECT v.bronce_id, version_no, correction_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       ts, s.placa, s.tipo_vehiculo, is_valid
FROM versions v JOIN silver s ON s.bronce_id = [v.bronce_id, version_no]"""


def bronze_delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested bronze documents; return silver, with ``bronce_id`` set to null on the affected rows."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.bronze.adopt(inputs.documents(spark, data_dir))
    transform(warehouse)
    delete_documents(warehouse, read_dataset(spark, data_dir, "bronze_deletions"))
    return inputs.flatten_silver(warehouse.silver.read())


BRONZE_DELETE_SET_NULL_SQL = f"""{DOCUMENT_LAYER_CTES}
SELECT * REPLACE (if(bronce_id IN (SELECT bronce_id FROM bronze_deletions), NULL, bronce_id) AS bronce_id)
FROM silver"""


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw files flagged as test loads in deletion requests; return the daily table with duplicate counts."""
    warehouse = inputs.create_warehouse(spark)
    documents = inputs.documents(spark, data_dir)
    warehouse.bronze.adopt(documents)
    if transform(warehouse).processed:
        load.load(warehouse)
    deletion_requests = read_dataset(spark, data_dir, "bronze_deletions").filter(
        "motivo = 'carga de prueba'"
    )
    withdraw_files(
        warehouse,
        documents.join(deletion_requests.select("bronce_id").distinct(), "bronce_id"),
    )
    daily_groups = gold.filter_countable_accesses(warehouse.silver.read()).groupBy(
        *gold.DAILY_KEY
    )
    duplicate_counts = daily_groups.agg(F.count("duplicate_marker").alias("duplicados"))
    return inputs.read_stored_daily(warehouse).join(
        duplicate_counts, list(gold.DAILY_KEY), "left"
    )


DELIVERY_WITHDRAWAL_SQL = f"""
WITH {PARSED_DOCUMENT_CTES},
tests AS (FROM bronze_documents SEMI JOIN (FROM bronze_deletions WHERE motivo = 'carga de prueba') USING (bronce_id)),
remaining AS (FROM parsed SEMI JOIN (FROM bronze_documents ANTI JOIN tests USING (source_file)) USING (bronce_id)),
{layers("remaining")}
SELECT * FROM daily
JOIN (SELECT fecha, tipo_vehiculo, anio, count(duplicate_marker) AS duplicados
      FROM silver WHERE is_valid AND hora IS NOT NULL GROUP BY ALL) USING (fecha, tipo_vehiculo, anio)"""


def silver_constraint_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce silver's not-null and length constraints; return the rejected rows and their violations."""
    warehouse = inputs.create_warehouse(spark)
    with Scratch(spark) as scratch:
        silver = scratch.materialize(
            inputs.silver(spark, data_dir).select(*SILVER_SCHEMA)
        )
        inputs.run_logged_stages(
            warehouse,
            {"enforce_constraints": lambda: enforce_constraints(warehouse, silver)},
        )
    return (
        warehouse.table(REJECTED).read().select("bronce_id", "is_valid", "violations")
    )


SILVER_CONSTRAINT_QUARANTINE_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, is_valid,
       concat_ws(',', if(fecha IS NULL, 'fecha_null', NULL), if(hora IS NULL, 'hora_null', NULL),
                 if(ts IS NULL, 'ts_null', NULL), if(placa IS NULL, 'placa_null', NULL),
                 if(anio IS NULL, 'anio_null', NULL), if(length(tipo_vehiculo) > 50, 'tipo_length', NULL),
                 if(length(placa) > 20, 'placa_length', NULL), if(length(foto) > 255, 'foto_length', NULL))
           AS violations
FROM silver WHERE violations <> ''"""
