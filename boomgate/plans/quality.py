"""Queries for data quality, lineage and scheduled job monitoring."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.operators.constraints import find_orphan_keys
from boomgate.operators.frames import union_with_label
from boomgate.operators.gold import daily_occupancy
from boomgate.operators.layers import Layers
from boomgate.operators.silver import clean, mark_duplicates, parse_times
from boomgate.plans import inputs
from boomgate.plans.layer_sql import (
    DOCUMENT_LAYER_CTES,
    RECORD_LAYER_CTES,
    percent,
    strip,
)
from boomgate.reports import lineage, quality, runs
from boomgate.sources.datasets import read_dataset
from boomgate.sources.documents import parse_documents
from boomgate.storage.scratch import Scratch, materialize


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row validation summary of the cleaned records."""
    return quality.validation_summary(inputs.cleaned(spark, data_dir))


VALIDATION_SUMMARY_SQL = f"""{RECORD_LAYER_CTES}
SELECT count(*) AS total_registros, count(*) FILTER (is_valid) AS registros_validos,
       count(*) FILTER (NOT is_valid) AS registros_invalidos,
       coalesce({percent("registros_validos", "total_registros")}, 0) AS porcentaje_validez,
       count(duplicate_marker) AS duplicados_detectados, count(DISTINCT tipo_vehiculo) AS tipos_vehiculo_unicos,
       count(DISTINCT placa) AS placas_unicas, min(fecha)::VARCHAR || ' a ' || max(fecha)::VARCHAR AS rango_fechas
FROM silver"""


def validity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of valid and invalid accesses."""
    return quality.validity_share(inputs.cleaned(spark, data_dir))


VALIDITY_SHARE_SQL = f"""{RECORD_LAYER_CTES}
SELECT is_valid, count(*) AS cantidad, {percent("count(*)", "sum(count(*)) OVER ()")} AS porcentaje
FROM silver GROUP BY is_valid"""


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid accesses by combination of validation errors."""
    return quality.error_breakdown(inputs.cleaned(spark, data_dir))


ERROR_BREAKDOWN_SQL = f"""{RECORD_LAYER_CTES}
SELECT validation_errors, count(*) AS cantidad FROM silver WHERE NOT is_valid GROUP BY ALL"""


def unclear_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw flag values that are not recognized as true or false."""
    return quality.unclear_flag_values(inputs.records(spark, data_dir))


UNCLEAR_FLAG_VALUES_SQL = f"""
SELECT bandera, valor, count(*) AS cantidad
FROM (UNPIVOT access_records ON engomado, bitacora, capacidad_sobrepasada, descanso_oficial, vacacional
      INTO NAME bandera VALUE valor)
WHERE lower({strip("valor")}) NOT IN ('sí', 'si', 'yes', 'true', '1', 'verdadero', 'no', 'false', '0', 'falso')
GROUP BY ALL"""


def duplicate_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accesses marked as duplicates."""
    return quality.duplicate_total(parse_times(inputs.records(spark, data_dir)))


DUPLICATE_TOTAL_SQL = f"{RECORD_LAYER_CTES} SELECT count(duplicate_marker) AS total_duplicados FROM silver"


def sticker_log_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity rates by parking sticker and logbook status."""
    return quality.sticker_log_validity(inputs.cleaned(spark, data_dir))


STICKER_LOG_VALIDITY_SQL = f"""{RECORD_LAYER_CTES}
SELECT if(engomado, 'Con', 'Sin') || ' Engomado' AS estado_engomado,
       if(bitacora, 'Con', 'Sin') || ' Bitácora' AS estado_bitacora, count(*) AS cantidad,
       count(*) FILTER (is_valid) AS validos, {percent("validos", "cantidad")} AS porcentaje_validos
FROM silver GROUP BY 1, 2"""


def latest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest invalid or duplicate accesses."""
    return quality.latest_anomalies(inputs.cleaned(spark, data_dir))


LATEST_ANOMALIES_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, ts, placa, tipo_vehiculo, validation_errors, duplicate_marker FROM silver
WHERE coalesce(validation_errors, duplicate_marker) IS NOT NULL ORDER BY ts DESC NULLS FIRST, bronce_id LIMIT 20"""


def calendar_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting holiday or vacation flags."""
    return quality.calendar_flag_conflicts(inputs.cleaned(spark, data_dir))


CALENDAR_FLAG_CONFLICTS_SQL = f"""{RECORD_LAYER_CTES},
stated AS (
    SELECT fecha, unnest(['descanso_oficial', 'vacacional']) AS bandera, unnest([descanso_oficial, vacacional]) AS yes
    FROM silver WHERE is_valid AND fecha IS NOT NULL
)
SELECT fecha, bandera, count(*) FILTER (yes) AS filas_si, count(*) FILTER (NOT yes) AS filas_no,
       filas_si > filas_no AS mayoria
FROM stated GROUP BY fecha, bandera HAVING count(DISTINCT yes) = 2"""


def dq_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accesses that violate each constraint and domain rule."""
    return quality.constraint_report(
        inputs.cleaned(spark, data_dir),
        read_dataset(spark, data_dir, "vehicle_catalog"),
    )


DQ_CONSTRAINT_REPORT_SQL = f"""{RECORD_LAYER_CTES},
counted AS (
    SELECT count(*) AS checked_rows, count(*) - count(fecha) AS fecha_null, count(*) - count(hora) AS hora_null,
           count(*) - count(ts) AS ts_null, count(*) - count(placa) AS placa_null, count(*) - count(anio) AS anio_null,
           count(*) FILTER (length(tipo_vehiculo) > 50) AS tipo_length,
           count(*) FILTER (length(placa) > 20) AS placa_length, count(*) FILTER (length(foto) > 255) AS foto_length,
           count(*) FILTER (hora < 0 OR hora > 23) AS hora_range,
           count(*) FILTER (barra_acceso < 1 OR barra_acceso > 2) AS barra_domain,
           count(tipo_vehiculo) - count(tipo_id) AS tipo_catalog
    FROM silver LEFT JOIN vehicle_catalog USING (tipo_vehiculo)
)
SELECT rule_name, checked_rows, failed_rows, coalesce({percent("failed_rows", "checked_rows")}, 0) AS porcentaje,
       failed_rows = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failed_rows)"""


def gold_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate gold keys caused by conflicting year values."""
    hourly_df = materialize(inputs.hourly(spark, data_dir))
    return quality.gold_key_violations(hourly_df, daily_occupancy(hourly_df))


GOLD_KEY_VIOLATIONS_SQL = f"""{RECORD_LAYER_CTES}
SELECT tabla, fecha, hora, tipo_vehiculo, count(*) AS filas, string_agg(anio::VARCHAR, ',' ORDER BY anio) AS anios,
       sum(total_accesos)::BIGINT AS total_accesos
FROM (SELECT 'gold_hourly_access' AS tabla, * FROM hourly
      UNION ALL BY NAME SELECT 'gold_daily_occupancy' AS tabla, * FROM daily)
GROUP BY ALL HAVING count(*) > 1"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections and deletion requests for unknown rows, and silver rows that the deletions would orphan."""
    documents = inputs.documents(spark, data_dir)
    deletions = read_dataset(spark, data_dir, "bronze_deletions")
    corrections = read_dataset(spark, data_dir, "access_corrections")
    # Each silver row maps to its own document, so only the documents pending deletion need to be parsed.
    records_to_delete = parse_documents(
        documents.join(deletions.select("bronce_id").distinct(), "bronce_id")
    )
    return union_with_label(
        "referencia",
        {
            "corrections": find_orphan_keys(
                corrections, inputs.records(spark, data_dir)
            ),
            "deletions": find_orphan_keys(deletions, documents),
            "silver": records_to_delete.selectExpr("bronce_id", "1L AS filas"),
        },
    )


ORPHAN_REFERENCES_SQL = f"""{DOCUMENT_LAYER_CTES}
SELECT referencia, bronce_id, count(*) AS filas
FROM (SELECT 'corrections' AS referencia, bronce_id FROM access_corrections ANTI JOIN access_records USING (bronce_id)
      UNION ALL SELECT 'deletions', bronce_id FROM bronze_deletions ANTI JOIN bronze_documents USING (bronce_id)
      UNION ALL SELECT 'silver', bronce_id FROM silver
      ANTI JOIN (FROM bronze_documents ANTI JOIN bronze_deletions USING (bronce_id)) USING (bronce_id))
WHERE bronce_id IS NOT NULL GROUP BY ALL"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range for bronze and each downstream layer."""
    documents = inputs.documents(spark, data_dir)
    unused_cols = (
        "bronce_id",
        "raw_loaded_at",
        "source_file",
        "ts",
        "placa",
        "foto",
        "validation_errors",
    )
    with Scratch(spark) as scratch:
        layers = Layers.derived_from(
            scratch.materialize(clean(parse_documents(documents)).drop(*unused_cols))
        )
        return materialize(
            lineage.layer_counts(
                documents, layers.silver, layers.hourly, layers.daily, layers.summary
            )
        )


LAYER_COUNTS_SQL = f"""{DOCUMENT_LAYER_CTES}
SELECT capa, total_registros, fecha_minima, fecha_maxima
FROM (VALUES
    ('BRONCE - Datos Raw', (SELECT list(fecha) FROM bronze_documents), (SELECT count(*) FROM bronze_documents)),
    ('PLATA - Datos Limpios', (SELECT list(fecha) FROM silver), (SELECT count(*) FROM silver)),
    ('ORO - Accesos por Hora', (SELECT list(fecha) FROM hourly), (SELECT count(*) FROM hourly)),
    ('ORO - Ocupación Diaria', (SELECT list(fecha) FROM daily), (SELECT count(*) FROM daily)),
    ('ORO - Resumen Tipo Vehículo', (SELECT list(primer_acceso) || list(ultimo_acceso) FROM summary),
     (SELECT count(*) FROM summary))
) layer(capa, dates, total_registros),
LATERAL (SELECT list_min(dates), list_max(dates)) span(fecha_minima, fecha_maxima)"""


def lineage_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discarded, valid, invalid and duplicate documents per source file."""
    documents = inputs.documents(spark, data_dir)
    cleaned_df = materialize(
        clean(parse_documents(documents)).select("bronce_id", "placa", "ts", "is_valid")
    )
    return lineage.by_source_file(documents, mark_duplicates(cleaned_df))


LINEAGE_BY_SOURCE_FILE_SQL = f"""{DOCUMENT_LAYER_CTES}
SELECT source_file, count(*) AS documentos, count(*) - count(is_valid) AS descartados,
       count(*) FILTER (is_valid) AS validos, count(validation_errors) AS invalidos,
       count(duplicate_marker) AS duplicados, min(raw_loaded_at) AS primera_carga,
       min(ts) AS primer_acceso, max(ts) AS ultimo_acceso
FROM bronze_documents LEFT JOIN silver USING (bronce_id) GROUP BY ALL"""


def bronze_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and row counts per load date, with a running total of rows."""
    return lineage.loads_by_date(inputs.documents(spark, data_dir))


BRONZE_LOAD_CHECK_SQL = """
SELECT *, (sum(registros) OVER (ORDER BY fecha_carga))::BIGINT AS acumulado
FROM (SELECT raw_loaded_at::DATE AS fecha_carga, count(DISTINCT source_file) AS archivos, count(*) AS registros
      FROM bronze_documents GROUP BY ALL)"""


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by ingestion latency bucket, measured from access time to load time."""
    return lineage.load_delays(inputs.records(spark, data_dir))


LOAD_DELAYS_SQL = f"""{RECORD_LAYER_CTES},
delays AS (
    SELECT (epoch_us(raw_loaded_at) - epoch_us(ts)) / 864e8 AS days,
           (days >= 0)::INT + (days > 1)::INT + (days > 2)::INT + (days > 7)::INT + (days > 30)::INT AS orden
    FROM checked WHERE ts IS NOT NULL
)
SELECT orden,
       ['Antes del acceso', 'Hasta 1 día', 'Hasta 2 días', 'Hasta 7 días', 'Hasta 30 días', 'Más de 30 días'][orden + 1]
           AS retraso,
       count(*) AS registros, {percent("count(*)", "(SELECT count(*) FROM delays)")} AS porcentaje
FROM delays GROUP BY 1"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery under a different name."""
    return lineage.find_resent_files(read_dataset(spark, data_dir, "report_lines"))


RESENT_FILES_SQL = """
SELECT source_file, first_value(source_file) OVER (PARTITION BY texts ORDER BY entregado, source_file) AS original,
       len(texts) AS lineas, entregado
FROM (SELECT source_file, list(line_text ORDER BY line_text) AS texts, min(delivered_at) AS entregado
      FROM report_lines WHERE line_no > 1 GROUP BY 1)
QUALIFY source_file <> original"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in bronze documents to detect new fields, renames and type changes."""
    return lineage.schema_drift(inputs.documents(spark, data_dir))


BRONZE_SCHEMA_DRIFT_SQL = f"""{DOCUMENT_LAYER_CTES},
entries AS (
    SELECT raw_loaded_at, unnest(json_keys(raw_record)) AS campo, unnest(json_type(raw_record, '$.*')) AS kind
    FROM objects
)
SELECT campo,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                 WHEN 'DOUBLE' THEN 'decimal' ELSE lower(kind) END AS tipo_json,
       count(*) AS documentos, min(raw_loaded_at) AS primera_carga, max(raw_loaded_at) AS ultima_carga,
       campo IN ('fecha', 'hora', 'tipo_vehiculo', 'placa', 'barra_acceso', 'engomado', 'bitacora', 'foto',
                 'capacidad_sobrepasada', 'descanso_oficial', 'vacacional', 'año') AS esperado
FROM entries GROUP BY ALL"""


def recent_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest run log entries."""
    return runs.recent_task_runs(read_dataset(spark, data_dir, "execution_log"))


RECENT_TASK_RUNS_SQL = f"""
SELECT log_id, dag_id, task_id, execution_date, task_duration_seconds::DOUBLE AS task_duration_seconds, status,
       records_processed, records_inserted,
       {percent("records_inserted", "greatest(records_processed, 0)")} AS tasa_exito_porcentaje
FROM execution_log ORDER BY execution_date DESC NULLS FIRST, log_id LIMIT 20"""


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retries, final failures and durations for each scheduled task."""
    return runs.task_reliability(read_dataset(spark, data_dir, "execution_log"))


TASK_RELIABILITY_SQL = """
WITH attempts AS (
    SELECT *, coalesce(status ILIKE 'success', false) AS ok FROM execution_log
    WHERE dag_id IS NOT NULL AND task_id IS NOT NULL AND execution_date IS NOT NULL AND task_start_time IS NOT NULL
    QUALIFY log_id = max(log_id) OVER (PARTITION BY dag_id, task_id, execution_date, task_start_time)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dag_id, task_id, execution_date ORDER BY task_start_time DESC) AS back
    FROM attempts
)
SELECT dag_id, task_id, count(*) FILTER (back = 1) AS ejecuciones, count(*) AS intentos,
       count(*) FILTER (back = 2) AS con_reintento, count(*) FILTER (back = 1 AND NOT ok) AS sin_exito,
       median((task_duration_seconds * 100)::BIGINT) FILTER (ok) / 100 AS mediana_segundos,
       (max(task_duration_seconds) FILTER (ok))::DOUBLE AS maximo_segundos
FROM numbered GROUP BY ALL"""
