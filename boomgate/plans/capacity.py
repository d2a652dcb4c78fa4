"""Peak-hour and over-capacity queries."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.plans import inputs
from boomgate.plans.facts import CRITICAL_HOURS_VIEW_SQL
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, alert, percent, ratio
from boomgate.reports import approximate, capacity
from boomgate.storage.scratch import materialize


def top_critical_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hours by over-capacity events, with an alert level."""
    return capacity.top_critical_hours(inputs.hourly(spark, data_dir))


TOP_CRITICAL_HOURS_SQL = f"""{RECORD_LAYER_CTES}
SELECT * EXCLUDE (descanso_oficial, vacacional), {alert("capacidad_sobrepasada_count")} AS nivel_alerta
FROM hourly ORDER BY 6 DESC, 5 DESC, 1, 2, 3, 4 LIMIT 20"""


def top_hours_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours by over-capacity events, with a critical or OK status."""
    return capacity.top_hours_status(inputs.hourly(spark, data_dir))


TOP_HOURS_STATUS_SQL = f"""{RECORD_LAYER_CTES}
SELECT * EXCLUDE (descanso_oficial, vacacional), if(capacidad_sobrepasada_count = 0, ' OK', ' CRÍTICO') AS estado
FROM hourly ORDER BY 6 DESC, 5 DESC, 1, 2, 3, 4 LIMIT 10"""


def critical_only_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours by over-capacity events, excluding hours with none."""
    return capacity.critical_only_top(inputs.hourly(spark, data_dir))


CRITICAL_ONLY_TOP_SQL = f"""{RECORD_LAYER_CTES}
SELECT * EXCLUDE (descanso_oficial, vacacional)
FROM hourly WHERE capacidad_sobrepasada_count > 0 ORDER BY 6 DESC, 5 DESC, 1, 2, 3, 4 LIMIT 10"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 combinations of hour of day and vehicle type by over-capacity events."""
    return capacity.peak_hours(inputs.hourly(spark, data_dir))


PEAK_HOURS_SQL = f"""{RECORD_LAYER_CTES}
SELECT hora, tipo_vehiculo, count(*) AS dias_con_datos, {ratio("sum(total_accesos)", "count(*)")} AS promedio_accesos,
       max(total_accesos) AS maximo_accesos, sum(capacidad_sobrepasada_count)::BIGINT AS eventos_criticos
FROM hourly GROUP BY 1, 2 ORDER BY 6 DESC, 4 DESC, 1, 2 LIMIT 15"""


def critical_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 over-capacity hours with their occupancy level."""
    return capacity.critical_hours_report(materialize(inputs.hourly(spark, data_dir)))


CRITICAL_HOURS_REPORT_SQL = (
    f"{CRITICAL_HOURS_VIEW_SQL} ORDER BY 1 DESC, 2 DESC, 3, 4 LIMIT 20"
)


def critical_hours_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hours of day by average event count when over capacity."""
    return capacity.critical_hours_recommendation(inputs.hourly(spark, data_dir))


CRITICAL_HOURS_RECOMMENDATION_SQL = f"""{RECORD_LAYER_CTES}
SELECT hora, count(*) AS dias_criticos,
       {ratio("sum(capacidad_sobrepasada_count)", "count(*)")} AS promedio_eventos_criticos,
       array_to_string(list_sort(list(DISTINCT tipo_vehiculo)), ', ') AS tipos_afectados
FROM hourly WHERE capacidad_sobrepasada_count > 0 GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10"""


def expansion_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the over-capacity rate for vacations, holidays and normal term time."""
    return capacity.expansion_by_period(inputs.daily(spark, data_dir))


EXPANSION_BY_PERIOD_SQL = f"""{RECORD_LAYER_CTES}
SELECT *, {percent("eventos_criticos", "total_accesos")} AS porcentaje_critico
FROM (SELECT descanso_oficial, vacacional,
             if(vacacional, 'Período Vacacional', if(descanso_oficial, 'Descanso Oficial', 'Período Lectivo Normal'))
                 AS periodo,
             sum(total_accesos)::BIGINT AS total_accesos, sum(capacidad_sobrepasada_events)::BIGINT AS eventos_criticos
      FROM daily GROUP BY 1, 2)"""


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average accesses per hour of day and rank the hours by total traffic."""
    return capacity.hourly_congestion(inputs.hourly(spark, data_dir))


HOURLY_CONGESTION_SQL = f"""{RECORD_LAYER_CTES}
SELECT *, {ratio("total_accesos", "dias_unicos")} AS promedio_accesos,
       (row_number() OVER (ORDER BY total_accesos DESC, hora))::INTEGER AS puesto
FROM (SELECT hora, sum(total_accesos)::BIGINT AS total_accesos, count(DISTINCT fecha) AS dias_unicos
      FROM hourly GROUP BY 1)"""


def overcapacity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive over-capacity hours into episodes."""
    return capacity.overcapacity_episodes(inputs.hourly(spark, data_dir))


OVERCAPACITY_EPISODES_SQL = f"""{RECORD_LAYER_CTES},
critical AS (
    SELECT fecha + to_hours(hora) AS begins, sum(total_accesos) AS accesses, sum(capacidad_sobrepasada_count) AS events
    FROM hourly GROUP BY 1 HAVING events > 0
)
SELECT min(begins) AS inicio, max(begins) + INTERVAL 1 HOUR AS fin, count(*) AS horas,
       sum(accesses)::BIGINT AS total_accesos, sum(events)::BIGINT AS eventos_criticos
FROM (SELECT *, begins - to_hours(row_number() OVER (ORDER BY begins)) AS episode FROM critical) GROUP BY episode"""


def hourly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-traffic outlier hours, removing them iteratively so that large spikes don't mask smaller ones."""
    return capacity.hourly_outliers(inputs.cleaned(spark, data_dir))


HOURLY_OUTLIERS_SQL = f"""{RECORD_LAYER_CTES.replace("WITH", "WITH RECURSIVE", 1)},
passes(inicio, total_accesos, ronda, removed) AS (
    SELECT date_trunc('hour', ts), count(*), 0, false FROM silver WHERE is_valid GROUP BY 1
    UNION ALL
    SELECT inicio, total_accesos, ronda + 1, n * x > s AND (n * x - s) * (n * x - s) > 9 * (n * q - s * s) AS outlier
    FROM (SELECT *, total_accesos::HUGEINT AS x, count(*) OVER peers AS n, sum(total_accesos) OVER peers AS s,
                 sum(total_accesos * total_accesos) OVER peers AS q
          FROM passes WHERE NOT removed WINDOW peers AS (PARTITION BY hour(inicio), isodow(inicio) > 5))
    QUALIFY bool_or(outlier) OVER ()
)
SELECT inicio, total_accesos, ronda FROM passes WHERE removed"""


def approx_occupancy_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quartile of hourly traffic, overall and per vehicle type."""
    return approximate.occupancy_thresholds(inputs.hourly(spark, data_dir))
