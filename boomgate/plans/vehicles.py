"""Traffic by vehicle type, category and barrier."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.plans import inputs
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, percent, ratio
from boomgate.reports import vehicles
from boomgate.sources.datasets import read_dataset


def vehicle_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle summary with daily average and over-capacity percentage."""
    return vehicles.vehicle_summary_report(inputs.summary(spark, data_dir))


VEHICLE_SUMMARY_REPORT_SQL = f"""{RECORD_LAYER_CTES}
SELECT *, {ratio("total_accesos", "dias_con_acceso")} AS promedio_por_dia,
       {percent("capacidad_sobrepasada_events", "total_accesos")} AS porcentaje_critico
FROM summary"""


def vehicle_summary_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access count, validity rate and over-capacity event count per vehicle type."""
    return vehicles.vehicle_summary_short(inputs.summary(spark, data_dir))


VEHICLE_SUMMARY_SHORT_SQL = f"""{RECORD_LAYER_CTES}
SELECT tipo_vehiculo, total_accesos, porcentaje_validez, capacidad_sobrepasada_events FROM summary"""


def problem_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle types most often affected by over-capacity events."""
    return vehicles.problem_vehicle_types(inputs.summary(spark, data_dir))


PROBLEM_VEHICLE_TYPES_SQL = f"""{RECORD_LAYER_CTES}
SELECT tipo_vehiculo, count(*) FILTER (capacidad_sobrepasada) AS capacidad_sobrepasada_events,
       {percent("capacidad_sobrepasada_events", "count(*)")} AS porcentaje_eventos_criticos
FROM silver WHERE tipo_vehiculo IS NOT NULL GROUP BY 1 HAVING bool_or(capacidad_sobrepasada)"""


def capacity_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle types with at least one over-capacity event."""
    return vehicles.capacity_offenders(inputs.summary(spark, data_dir))


CAPACITY_OFFENDERS_SQL = f"""{RECORD_LAYER_CTES}
SELECT tipo_vehiculo, capacidad_sobrepasada_events, total_accesos,
       {percent("capacidad_sobrepasada_events", "total_accesos")} AS porcentaje_critico,
       {percent("accesos_con_engomado", "total_accesos")} AS porcentaje_engomado
FROM summary WHERE capacidad_sobrepasada_events > 0"""


def vehicle_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle type's share of valid accesses and over-capacity events."""
    return vehicles.vehicle_traffic_share(inputs.cleaned(spark, data_dir))


VEHICLE_TRAFFIC_SHARE_SQL = f"""{RECORD_LAYER_CTES}
SELECT *, {percent("total_accesos", "sum(total_accesos) OVER ()")} AS porcentaje_trafico,
       {percent("eventos_criticos", "sum(eventos_criticos) OVER ()")} AS porcentaje_eventos
FROM (SELECT tipo_vehiculo, count(*) AS total_accesos, count(*) FILTER (capacidad_sobrepasada) AS eventos_criticos
      FROM silver WHERE is_valid GROUP BY 1)"""


def access_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by the catalog's general vehicle category."""
    catalog = read_dataset(spark, data_dir, "vehicle_catalog")
    return vehicles.access_by_category(inputs.cleaned(spark, data_dir), catalog)


ACCESS_BY_CATEGORY_SQL = f"""{RECORD_LAYER_CTES}
SELECT coalesce(categoria_general, 'Sin categoría') AS categoria_general, count(*) AS total_accesos,
       count(*) FILTER (is_valid) AS accesos_validos, count(*) FILTER (capacidad_sobrepasada) AS eventos_criticos,
       {percent("count(*)", "(SELECT count(*) FROM access_records)")} AS porcentaje
FROM silver LEFT JOIN vehicle_catalog USING (tipo_vehiculo) GROUP BY 1"""


def access_bar_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the access count, operating days and mean access hour per barrier."""
    return vehicles.access_bar_distribution(inputs.cleaned(spark, data_dir))


ACCESS_BAR_DISTRIBUTION_SQL = f"""{RECORD_LAYER_CTES}
SELECT barra_acceso, count(*) AS total_accesos, count(DISTINCT ts::DATE) AS dias_operativo,
       {ratio("sum(hour(ts))", "count(*)", unit=10)} AS hora_promedio,
       {percent("count(*)", "(SELECT count(barra_acceso) FROM silver)")} AS porcentaje
FROM silver WHERE is_valid AND barra_acceso IS NOT NULL GROUP BY 1"""
