"""Traffic by hour, weekday, day type, month and year."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.plans import inputs
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, band, percent, ratio
from boomgate.reports import calendar


def hourly_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table in chronological order."""
    return calendar.hourly_listing(inputs.hourly(spark, data_dir))


HOURLY_LISTING_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM hourly ORDER BY 1, 2, 3, 4"


def daily_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table's metrics, ordered by date descending."""
    return calendar.daily_listing(inputs.daily(spark, data_dir))


DAILY_LISTING_SQL = f"{RECORD_LAYER_CTES} SELECT * EXCLUDE (descanso_oficial, vacacional) FROM daily ORDER BY 1 DESC, 2, 3"


def hour_band_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid accesses by hour of day, labelling each hour with one of five time bands."""
    return calendar.hour_band_pattern(inputs.cleaned(spark, data_dir))


HOUR_BAND_PATTERN_SQL = f"""{RECORD_LAYER_CTES}
SELECT hour(ts)::INTEGER AS hora, if(hour(ts) BETWEEN 6 AND 17, {band("hour(ts)")}, 'Nocturno') AS franja,
       count(*) AS total_accesos, count(DISTINCT ts::DATE) AS dias_unicos
FROM silver WHERE is_valid GROUP BY 1, 2"""


def weekday_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and over-capacity events by weekday and vehicle type."""
    return calendar.weekday_occupancy(inputs.daily(spark, data_dir))


_DAILY_ROW_FIGURES = f"""{ratio("sum(d.total_accesos)", "count(fecha)")} AS promedio_accesos,
    sum(d.total_accesos)::BIGINT AS total_accesos, sum(capacidad_sobrepasada_events)::BIGINT AS eventos_criticos"""

WEEKDAY_OCCUPANCY_SQL = f"""{RECORD_LAYER_CTES}
SELECT dia_semana, tipo_vehiculo, isodow(fecha)::INTEGER AS orden, count(*) AS dias_unicos, {_DAILY_ROW_FIGURES}
FROM daily d GROUP BY 1, 2, 3"""


def holiday_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic on official holidays and normal days."""
    return calendar.holiday_vs_normal(inputs.daily(spark, data_dir))


HOLIDAY_VS_NORMAL_SQL = f"""{RECORD_LAYER_CTES}
SELECT tipo_dia, count(fecha) AS registros, {_DAILY_ROW_FIGURES}
FROM (VALUES ('Descanso Oficial', true), ('Día Normal', false)) kinds(tipo_dia, descanso_oficial)
LEFT JOIN daily d USING (descanso_oficial) GROUP BY 1"""


def vacation_vs_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic during vacation periods and term time."""
    return calendar.vacation_vs_term(inputs.daily(spark, data_dir))


VACATION_VS_TERM_SQL = f"""{RECORD_LAYER_CTES}
SELECT if(vacacional, 'Período Vacacional', 'Período Lectivo') AS periodo, count(*) AS registros, {_DAILY_ROW_FIGURES}
FROM daily d GROUP BY 1"""


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily traffic on weekdays (Monday to Friday) and weekends."""
    return calendar.weekday_vs_weekend(inputs.daily(spark, data_dir))


_PER_DATE_FIGURES = f"""count(DISTINCT fecha) AS dias_unicos, sum(d.total_accesos)::BIGINT AS total_accesos,
    {ratio("sum(d.total_accesos)", "count(DISTINCT fecha)")} AS promedio_por_dia"""

WEEKDAY_VS_WEEKEND_SQL = f"""{RECORD_LAYER_CTES}
SELECT if(isodow(fecha) > 5, 'Fin de semana', 'Lunes a viernes') AS tipo_dia, {_PER_DATE_FIGURES}
FROM daily d GROUP BY 1"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by year and vehicle type."""
    return calendar.yearly_trend(inputs.daily(spark, data_dir))


YEARLY_TREND_SQL = f"""{RECORD_LAYER_CTES}
SELECT anio, tipo_vehiculo, {_PER_DATE_FIGURES}, sum(capacidad_sobrepasada_events)::BIGINT AS eventos_criticos
FROM daily d GROUP BY 1, 2"""


def holiday_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage decrease in average daily traffic on official holidays."""
    return calendar.holiday_reduction(inputs.daily(spark, data_dir))


HOLIDAY_REDUCTION_SQL = f"""{RECORD_LAYER_CTES},
dated AS (SELECT *, bool_or(descanso_oficial) OVER (PARTITION BY fecha) AS holiday FROM daily),
sums AS (
    SELECT count(DISTINCT fecha) FILTER (holiday) AS dias_descanso, sum(total_accesos) FILTER (holiday) AS h,
           count(DISTINCT fecha) FILTER (NOT holiday) AS dias_normales, sum(total_accesos) FILTER (NOT holiday) AS n
    FROM dated
)
SELECT dias_descanso, dias_normales, {ratio("h", "dias_descanso")} AS promedio_descanso,
       {ratio("n", "dias_normales")} AS promedio_normal,
       {percent("n * dias_descanso - h * dias_normales", "n * dias_descanso")} AS reduccion_porcentaje
FROM sums"""


def daily_consolidated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 daily rows, labelled as holiday, vacation or normal."""
    return calendar.daily_consolidated_report(inputs.daily(spark, data_dir))


DAILY_CONSOLIDATED_REPORT_SQL = f"""{RECORD_LAYER_CTES}
SELECT fecha, tipo_vehiculo, anio, dia_semana, total_accesos, capacidad_sobrepasada_events, pico_hora, pico_valor,
       if(descanso_oficial, '🔴 Descanso Oficial', if(vacacional, '🟠 Período Vacacional', '🟢 Normal')) AS tipo_dia
FROM daily ORDER BY 1 DESC, 2, 3 LIMIT 30"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up access, event, distinct plate and day counts by month, year and vehicle type, with subtotals."""
    return calendar.traffic_rollup(inputs.cleaned(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{RECORD_LAYER_CTES}
SELECT coalesce(m, y, 'TOTAL') AS periodo, coalesce(kind, 'TOTAL') AS tipo_vehiculo, count(*) AS total_accesos,
       count(*) FILTER (capacidad_sobrepasada) AS eventos_criticos, count(DISTINCT placa) AS placas_unicas,
       count(DISTINCT ts::DATE) AS dias_unicos
FROM (SELECT *, tipo_vehiculo AS kind, strftime(ts, '%Y') AS y, strftime(ts, '%Y-%m') AS m FROM silver WHERE is_valid)
GROUP BY ROLLUP (y, m), ROLLUP (kind) HAVING count(*) > 0"""
