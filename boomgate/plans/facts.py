"""Queries for the gold tables and the two views over them."""

from pyspark.sql import DataFrame, SparkSession

from boomgate.operators import gold
from boomgate.plans import inputs
from boomgate.plans.layer_sql import RECORD_LAYER_CTES
from boomgate.storage.scratch import Scratch
from boomgate.storage.sql import CRITICAL_HOURS_VIEW, DAILY_VIEW, create_analyst_views


def gold_hourly_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid accesses and over-capacity events by date, hour and vehicle type."""
    return inputs.hourly(spark, data_dir)


GOLD_HOURLY_ACCESS_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM hourly"


def gold_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per vehicle type, with the hourly average and peak hour."""
    return inputs.daily(spark, data_dir)


GOLD_DAILY_OCCUPANCY_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM daily"


def gold_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validity, dates and flag counts per vehicle type."""
    return inputs.summary(spark, data_dir)


GOLD_VEHICLE_SUMMARY_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM summary"


def gold_time_band_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by time band, vehicle type and year."""
    return gold.time_band_patterns(inputs.hourly(spark, data_dir))


GOLD_TIME_BAND_PATTERNS_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM bands"


def daily_bar_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row's access counts by barrier, as JSON."""
    return gold.daily_barrier_breakdown(inputs.cleaned(spark, data_dir))


DAILY_BAR_BREAKDOWN_SQL = f"""{RECORD_LAYER_CTES},
barriers AS (
    SELECT fecha, tipo_vehiculo, anio, barra_acceso, count(*) AS n FROM silver
    WHERE is_valid AND fecha IS NOT NULL AND hora IS NOT NULL AND anio IS NOT NULL GROUP BY ALL
)
SELECT fecha, tipo_vehiculo, anio, sum(n)::BIGINT AS total_accesos,
       concat('{{', string_agg('"' || barra_acceso || '":' || n, ',' ORDER BY barra_acceso), '}}')
           AS accesos_por_barra_acceso
FROM barriers GROUP BY ALL"""


def daily_consolidated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table and read it through its named view, which adds a weekday number."""
    warehouse = inputs.create_warehouse(spark)
    with Scratch(spark) as scratch:
        # The counts are read twice, by hour and by barrier. Materialise them so each read doesn't re-clean all accesses.
        counts_df = scratch.materialize(
            gold.aggregate_access_counts(
                gold.filter_countable_accesses(inputs.cleaned(spark, data_dir))
            )
        )
        warehouse.daily.replace(gold.days_of(counts_df))
    create_analyst_views(warehouse)
    return spark.table(DAILY_VIEW)


DAILY_CONSOLIDATED_VIEW_SQL = f"{RECORD_LAYER_CTES} SELECT *, dayofweek(fecha)::INTEGER AS dia_semana_num FROM daily"


def critical_hours_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly table and read its over-capacity hours and occupancy levels through the named view."""
    warehouse = inputs.create_warehouse(spark)
    warehouse.hourly.replace(inputs.hourly(spark, data_dir))
    create_analyst_views(warehouse)
    return spark.table(CRITICAL_HOURS_VIEW)


CRITICAL_HOURS_VIEW_SQL = f"""{RECORD_LAYER_CTES}
SELECT * EXCLUDE (descanso_oficial, vacacional),
       ['Bajo', 'Medio', 'Alto'][1 + (total_accesos >= quantile_cont(total_accesos, 0.5) OVER ())::INTEGER
                                   + (total_accesos >= quantile_cont(total_accesos, 0.75) OVER ())::INTEGER]
           AS nivel_ocupacion
FROM hourly QUALIFY capacidad_sobrepasada_count > 0"""
