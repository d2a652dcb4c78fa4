"""Analyst queries over a loaded warehouse: report exports and ad hoc SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession

from boomgate.jobs.export import export_executive_summary, export_report_pack
from boomgate.jobs.load import load
from boomgate.jobs.stages import FAILED, SUCCESS
from boomgate.jobs.transform import overwrite_silver
from boomgate.operators.frames import union_with_label
from boomgate.plans import inputs
from boomgate.plans.facts import CRITICAL_HOURS_VIEW_SQL
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, ratio
from boomgate.session import run_concurrently
from boomgate.sources.datasets import read_dataset
from boomgate.storage.scratch import Scratch
from boomgate.storage.sql import run_script, run_statement

logger = logging.getLogger(__name__)

# Traffic and critical hours per catalog type from both views, with row counts from the other layers.
OVERVIEW_STATEMENT = """
WITH traffic AS (
    SELECT tipo_vehiculo, sum(total_accesos) AS total_accesos,
           sum(IF(dia_semana_num IN (0, 6), total_accesos, 0)) AS accesos_fin_de_semana
    FROM daily_consolidated GROUP BY tipo_vehiculo
), strain AS (
    SELECT tipo_vehiculo, count(*) AS horas_criticas FROM critical_hours GROUP BY tipo_vehiculo
), copies AS (
    SELECT tipo_vehiculo, count(duplicate_marker) AS duplicados FROM silver_access GROUP BY tipo_vehiculo
)
SELECT tipo_vehiculo, categoria_general, total_accesos, accesos_fin_de_semana,
       coalesce(horas_criticas, 0) AS horas_criticas, duplicados,
       (SELECT count(*) FROM bronze_access_raw) AS documentos_bronce,
       (SELECT count_if(upper(status) = 'FAILED') FROM run_log) AS intentos_fallidos
FROM vehicle_types JOIN traffic USING (tipo_vehiculo) JOIN copies USING (tipo_vehiculo)
LEFT JOIN strain USING (tipo_vehiculo)
"""


def adhoc_sql_over_layers(
    spark: SparkSession, data_dir: str, statement: str = OVERVIEW_STATEMENT
) -> DataFrame:
    """Load a warehouse from the input tables and run a Spark SQL statement over its tables and views."""
    warehouse = inputs.create_warehouse(spark)
    run_concurrently(
        spark,
        {
            "silver": lambda: overwrite_silver(
                warehouse, inputs.records(spark, data_dir)
            ),
            "bronze": lambda: warehouse.bronze.adopt(inputs.documents(spark, data_dir)),
            "run log": lambda: warehouse.run_log.replace(
                read_dataset(spark, data_dir, "execution_log")
            ),
            "catalog": lambda: warehouse.catalog.replace(
                read_dataset(spark, data_dir, "vehicle_catalog")
            ),
        },
    )
    load(warehouse)
    return run_statement(warehouse, statement)


ADHOC_SQL_OVER_LAYERS_SQL = f"""{RECORD_LAYER_CTES}
SELECT tipo_vehiculo, categoria_general, sum(h.total_accesos)::BIGINT AS total_accesos,
       sum(if(isodow(fecha) > 5, h.total_accesos, 0))::BIGINT AS accesos_fin_de_semana,
       count(*) FILTER (capacidad_sobrepasada_count > 0) AS horas_criticas, any_value(marked) AS duplicados,
       (SELECT count(*) FROM bronze_documents) AS documentos_bronce,
       (SELECT count(*) FROM execution_log WHERE status ILIKE 'failed') AS intentos_fallidos
FROM hourly h JOIN vehicle_catalog USING (tipo_vehiculo)
JOIN (SELECT tipo_vehiculo, count(duplicate_marker) AS marked FROM silver GROUP BY 1) USING (tipo_vehiculo)
GROUP BY 1, 2"""


# Post-load checks, each returning a label and a count. The fourth statement simulates an accidental write and must be rejected.
CHECK_SCRIPT = """
-- Run after each load; every result is a label with a count.
SELECT is_valid, count(*) AS accesos FROM silver_access GROUP BY is_valid;
SELECT array_join(validation_errors, ' | ') AS errores, count(*) AS accesos
FROM silver_access WHERE NOT is_valid GROUP BY errores;;
SELECT 'duplicados; total' AS medida, count(duplicate_marker) AS accesos FROM silver_access;
INSERT INTO gold_vehicle_summary SELECT * FROM gold_vehicle_summary;
SELECT tipo_vehiculo, total_accesos FROM gold_vehicle_summary;
SELECT nivel_ocupacion, count(*) AS horas FROM critical_hours GROUP BY nivel_ocupacion
"""


def sql_script_run(
    spark: SparkSession, data_dir: str, script: str = CHECK_SCRIPT
) -> DataFrame:
    """Load a warehouse and run a script of two-column checks; return all result rows plus one per failed statement."""
    warehouse = inputs.create_warehouse(spark)
    scratch = Scratch(spark)
    results = {}
    overwrite_silver(warehouse, inputs.records(spark, data_dir))
    load(warehouse)

    def store_result(statement_number: int, df: DataFrame) -> None:
        labelled_df = df.toDF("label", "count").selectExpr(
            "string(label) AS etiqueta", "bigint(count) AS cantidad"
        )
        results[statement_number] = scratch.materialize(labelled_df).selectExpr(
            f"'{SUCCESS}' AS status", "*"
        )

    failure_df = spark.sql(
        f"SELECT '{FAILED}' AS status, string(NULL) AS etiqueta, bigint(NULL) AS cantidad"
    )
    for outcome in run_script(warehouse, script, store_result):
        if outcome.error:
            logger.warning("Statement %d failed: %s", outcome.number, outcome.error)
            results[outcome.number] = failure_df
    return union_with_label("statement_no", results)


SQL_SCRIPT_RUN_SQL = f"""{RECORD_LAYER_CTES}
SELECT statement_no, if(statement_no = 4, 'FAILED', 'SUCCESS') AS status, etiqueta, cantidad
FROM (SELECT 1, is_valid::VARCHAR, count(*) FROM silver GROUP BY 2
      UNION ALL SELECT 2, validation_errors, count(*) FROM silver WHERE NOT is_valid GROUP BY 2
      UNION ALL SELECT 3, 'duplicados; total', count(duplicate_marker) FROM silver
      UNION ALL SELECT 4, NULL, NULL
      UNION ALL SELECT 5, tipo_vehiculo, total_accesos FROM summary
      UNION ALL SELECT 6, nivel_ocupacion, count(*) FROM ({CRITICAL_HOURS_VIEW_SQL}) GROUP BY 2
) results(statement_no, etiqueta, cantidad)"""


def report_pack_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse once and export all standard reports; return the number of rows read back from each."""
    warehouse = inputs.create_warehouse(spark)
    overwrite_silver(warehouse, inputs.records(spark, data_dir))
    load(warehouse)
    exported = export_report_pack(warehouse, inputs.new_folder(spark, "reports"))
    return union_with_label(
        "report_name",
        {name: df.selectExpr("count(*) AS filas") for name, df in exported.items()},
    )


def executive_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the executive summary for the latest 30 dates as CSV; return the data read back from the export."""
    return export_executive_summary(
        inputs.daily(spark, data_dir), inputs.new_folder(spark, "reports")
    )


EXECUTIVE_DAILY_EXPORT_SQL = f"""{RECORD_LAYER_CTES}
SELECT fecha, count(DISTINCT tipo_vehiculo) AS tipos_vehiculos, sum(total_accesos)::BIGINT AS total_accesos,
       max(pico_valor) AS maximo_por_hora,
       {ratio("sum(promedio_accesos_hora::DECIMAL(18, 2)) * 100", "count(*) * 100")} AS promedio_por_hora,
       count(*) FILTER (capacidad_sobrepasada_events > 0) AS tipos_con_capacidad_sobrepasada
FROM daily GROUP BY 1 ORDER BY 1 DESC LIMIT 30"""
