"""Gold tables: aggregates of silver that feed the reports.

Only the hourly table and the vehicle summary scan the accesses, and both partially aggregate before their
single large shuffle. The others derive from the hourly table, whose size depends on the date range rather
than on traffic. ``anio`` is the year as recorded, so a mistyped year produces a separate row.

Persisted gold is built from ``tallies``: signed, additive access counts from which all four tables are derived.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import percent, ratio
from boomgate.functions.calendar import time_band, weekday_name
from boomgate.schemas import CLEANED_SCHEMA

HOURLY_KEY = ("fecha", "hora", "tipo_vehiculo", "anio")
DAILY_KEY = ("fecha", "tipo_vehiculo", "anio")
BAND_KEY = ("rango_horario", "tipo_vehiculo", "anio")

# Maps each count column of the vehicle summary to the flag it counts.
FLAG_COUNTS = {
    "accesos_con_engomado": "engomado",
    "accesos_con_bitacora": "bitacora",
    "accesos_descanso_oficial": "descanso_oficial",
    "accesos_vacacional": "vacacional",
    "capacidad_sobrepasada_events": "capacidad_sobrepasada",
}
BARRIER_COUNTS_COLUMN = "accesos_por_barra_acceso"

_ACCESS_COUNT_KEY = (*HOURLY_KEY, "barra_acceso", "is_valid")
_ACCESS_COUNT_MEASURES = ("total_accesos", *FLAG_COUNTS)
ACCESS_COUNT_COLUMNS = {
    **{name: CLEANED_SCHEMA[name] for name in _ACCESS_COUNT_KEY},
    **dict.fromkeys(_ACCESS_COUNT_MEASURES, "bigint"),
}


def _calendar_flag_aggregates() -> list[Column]:
    """Return aggregates that mark a period as holiday or vacation if any of its rows has that flag set."""
    return [F.bool_or(flag).alias(flag) for flag in ("descanso_oficial", "vacacional")]


def filter_countable_accesses(accesses: DataFrame) -> DataFrame:
    """Keep the accesses counted in the fact tables: valid rows with a non-null date, hour and year."""
    return accesses.filter("is_valid").dropna(subset=["fecha", "hora", "anio"])


def hourly_access(accesses: DataFrame) -> DataFrame:
    """Count accesses and over-capacity events by date, hour and vehicle type, without deduplicating."""
    return (
        filter_countable_accesses(accesses)
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count("*").alias("total_accesos"),
            F.count_if("capacidad_sobrepasada").alias("capacidad_sobrepasada_count"),
            *_calendar_flag_aggregates(),
        )
    )


def daily_occupancy(hourly: DataFrame) -> DataFrame:
    """Aggregate by date and vehicle type: totals, the average over hours with traffic, and the earliest peak hour."""
    total = F.sum("total_accesos")
    return hourly.groupBy(*DAILY_KEY).agg(
        total.alias("total_accesos"),
        F.sum("capacidad_sobrepasada_count").alias("capacidad_sobrepasada_events"),
        *_calendar_flag_aggregates(),
        weekday_name("fecha").alias("dia_semana"),
        ratio(total, F.count("*")).alias("promedio_accesos_hora"),
        F.max_by("hora", F.expr("total_accesos * 24 - hora")).alias("pico_hora"),
        F.max("total_accesos").alias("pico_valor"),
    )


def time_band_patterns(hourly: DataFrame) -> DataFrame:
    """Aggregate by time band, vehicle type and year: totals and the average over days with traffic."""
    total = F.sum("total_accesos")
    return (
        hourly.withColumn("rango_horario", time_band(F.col("hora")))
        .groupBy(*BAND_KEY)
        .agg(
            total.alias("total_accesos"),
            ratio(total, F.count_distinct("fecha")).alias("promedio_accesos_dia"),
            F.sum("capacidad_sobrepasada_count").alias("capacidad_sobrepasada_events"),
            *_calendar_flag_aggregates(),
        )
    )


def aggregate_vehicle_days(accesses: DataFrame) -> DataFrame:
    """Compute vehicle summary subtotals by type and date. Subtotals from separate batches can be merged."""
    return (
        accesses.groupBy("tipo_vehiculo", "fecha").agg(
            F.count("tipo_vehiculo").alias("total_accesos"),
            F.count_if("is_valid").alias("total_accesos_validos"),
            *[F.count_if(flag).alias(name) for name, flag in FLAG_COUNTS.items()],
        )
        # Drop accesses with a null type. Filtering on the type itself would evaluate its expression twice.
        .filter("total_accesos > 0")
    )


def summarize_vehicle_days(subtotals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_vehicle_days`` output into the vehicle summary, counting each distinct date once."""
    total = F.sum("total_accesos")
    valid_count = F.sum("total_accesos_validos")
    return subtotals.groupBy("tipo_vehiculo").agg(
        total.alias("total_accesos"),
        valid_count.alias("total_accesos_validos"),
        (total - valid_count).alias("total_accesos_invalidos"),
        percent(valid_count, total).alias("porcentaje_validez"),
        F.min("fecha").alias("primer_acceso"),
        F.max("fecha").alias("ultimo_acceso"),
        F.count_distinct("fecha").alias("dias_con_acceso"),
        *[F.sum(name).alias(name) for name in FLAG_COUNTS],
    )


def vehicle_summary(accesses: DataFrame) -> DataFrame:
    """Summarize validity, dates and flag counts per vehicle type, including invalid accesses."""
    return summarize_vehicle_days(aggregate_vehicle_days(accesses))


def _aggregate_by_barrier(df: DataFrame, accesses: Column) -> DataFrame:
    map_entry = F.when(F.isnotnull("barra_acceso"), F.struct("barra_acceso", "count"))
    return (
        filter_countable_accesses(df)
        .groupBy(*DAILY_KEY, "barra_acceso")
        .agg(accesses.alias("count"))
        .filter("count > 0")
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum("count").alias("total_accesos"),
            F.to_json(
                F.map_from_entries(F.sort_array(F.collect_list(map_entry)))
            ).alias(BARRIER_COUNTS_COLUMN),
        )
    )


def daily_barrier_breakdown(accesses: DataFrame) -> DataFrame:
    """Build a JSON object mapping barrier number to access count for each row of the daily table."""
    return _aggregate_by_barrier(accesses, F.count("*"))


def aggregate_access_counts(accesses: DataFrame, *, sign: int = 1) -> DataFrame:
    """Count accesses and their flags by hour, type, barrier and validity. A ``sign`` of -1 produces retractions."""
    counts = {"total_accesos": F.count("*")} | {
        name: F.count_if(flag) for name, flag in FLAG_COUNTS.items()
    }
    return accesses.groupBy(*_ACCESS_COUNT_KEY).agg(
        *[(sign * count).alias(name) for name, count in counts.items()]
    )


def _sum_access_counts(tallies: DataFrame, *key: str) -> DataFrame:
    return tallies.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in _ACCESS_COUNT_MEASURES]
    )


def add_up(tallies: DataFrame) -> DataFrame:
    """Sum access counts into one row per key, dropping keys whose measures all net to zero."""
    return _sum_access_counts(tallies, *_ACCESS_COUNT_KEY).filter(
        " OR ".join(f"{name} <> 0" for name in _ACCESS_COUNT_MEASURES)
    )


def hours_of(tallies: DataFrame) -> DataFrame:
    """Build the ``hourly_access`` table from pre-aggregated access counts."""
    hourly = _sum_access_counts(filter_countable_accesses(tallies), *HOURLY_KEY).filter(
        "total_accesos > 0"
    )
    flag_exprs = [
        f"accesos_{flag} > 0 AS {flag}" for flag in ("descanso_oficial", "vacacional")
    ]
    event_count_expr = "capacidad_sobrepasada_events AS capacidad_sobrepasada_count"
    return hourly.selectExpr(
        *HOURLY_KEY, "total_accesos", event_count_expr, *flag_exprs
    )


def days_of(tallies: DataFrame) -> DataFrame:
    """Build the ``daily_occupancy`` table, with its breakdown by barrier, from pre-aggregated access counts."""
    barrier_counts = _aggregate_by_barrier(tallies, F.sum("total_accesos")).drop(
        "total_accesos"
    )
    return daily_occupancy(hours_of(tallies)).join(barrier_counts, list(DAILY_KEY))


def vehicles_of(tallies: DataFrame) -> DataFrame:
    """Build the ``vehicle_summary`` table from pre-aggregated access counts."""
    subtotals = _sum_access_counts(
        tallies.filter("tipo_vehiculo IS NOT NULL"),
        "tipo_vehiculo",
        "fecha",
        "is_valid",
    )
    valid_count = F.expr("IF(is_valid, total_accesos, 0)")
    return summarize_vehicle_days(
        subtotals.filter("total_accesos > 0").withColumn(
            "total_accesos_validos", valid_count
        )
    )
