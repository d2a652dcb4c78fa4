"""The two analyst views over the gold layer.

They are defined as SQL strings because Spark re-analyses a SQL view on every use, so a warehouse's
named views always reflect its current data. The DataFrame functions reuse the same SQL.
"""

from pyspark.sql import DataFrame

DAILY_CONSOLIDATED = """
SELECT fecha, tipo_vehiculo, anio, total_accesos, capacidad_sobrepasada_events, descanso_oficial, vacacional,
       dia_semana, promedio_accesos_hora, pico_hora, pico_valor, dayofweek(fecha) - 1 AS dia_semana_num
FROM {daily}
"""

# The exact percentile keeps one counter per distinct total. Totals that sum to N accesses have
# fewer than sqrt(2N) distinct values.
CRITICAL_HOURS = """
SELECT fecha, hora, tipo_vehiculo, anio, total_accesos, capacidad_sobrepasada_count,
       CASE WHEN total_accesos < limits[0] THEN 'Bajo' WHEN total_accesos < limits[1] THEN 'Medio' ELSE 'Alto' END
           AS nivel_ocupacion
FROM (SELECT *, (SELECT percentile(total_accesos, array(0.5, 0.75)) FROM {hourly}) AS limits FROM {hourly})
WHERE capacidad_sobrepasada_count > 0
"""


def daily_consolidated(daily_df: DataFrame) -> DataFrame:
    """Return the daily table with a weekday number, from 0 (Sunday) to 6 (Saturday)."""
    return daily_df.sparkSession.sql(DAILY_CONSOLIDATED, daily=daily_df)


def critical_hours(hourly_df: DataFrame) -> DataFrame:
    """Return hours with over-capacity events, classified against the median and upper quartile of all hours."""
    return hourly_df.sparkSession.sql(CRITICAL_HOURS, hourly=hourly_df)
