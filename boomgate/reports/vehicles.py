"""Traffic reports by vehicle type, catalog category and barrier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import percent, ratio
from boomgate.operators.frames import single_partition_sum
from boomgate.schemas import NO_CATEGORY
from boomgate.storage.scratch import materialize


def vehicle_summary_report(summary: DataFrame) -> DataFrame:
    """Return the vehicle summary with daily averages and over-capacity percentages, busiest type first."""
    rates = {
        "promedio_por_dia": ratio("total_accesos", "dias_con_acceso"),
        "porcentaje_critico": percent("capacidad_sobrepasada_events", "total_accesos"),
    }
    return summary.withColumns(rates).orderBy(F.desc("total_accesos"), "tipo_vehiculo")


def vehicle_summary_short(summary: DataFrame) -> DataFrame:
    """Return the access count, validity rate and over-capacity event count for each vehicle type."""
    return vehicle_summary_report(summary).select(
        "tipo_vehiculo",
        "total_accesos",
        "porcentaje_validez",
        "capacidad_sobrepasada_events",
    )


def capacity_offenders(summary: DataFrame) -> DataFrame:
    """Return the vehicle types with over-capacity events and their percentage of accesses with a sticker."""
    return (
        summary.filter("capacidad_sobrepasada_events > 0")
        .select(
            "tipo_vehiculo",
            "capacidad_sobrepasada_events",
            "total_accesos",
            percent("capacidad_sobrepasada_events", "total_accesos").alias(
                "porcentaje_critico"
            ),
            percent("accesos_con_engomado", "total_accesos").alias(
                "porcentaje_engomado"
            ),
        )
        .orderBy(F.desc("capacidad_sobrepasada_events"), "tipo_vehiculo")
    )


def problem_vehicle_types(summary: DataFrame) -> DataFrame:
    """Rank vehicle types by over-capacity events, with the percentage of their accesses affected."""
    return capacity_offenders(summary).selectExpr(
        "tipo_vehiculo",
        "capacidad_sobrepasada_events",
        "porcentaje_critico AS porcentaje_eventos_criticos",
    )


def vehicle_traffic_share(silver: DataFrame) -> DataFrame:
    """Compute the share of valid traffic and over-capacity events for each of the six recognized vehicle types."""
    counts_by_type = (
        silver.filter("is_valid")
        .groupBy("tipo_vehiculo")
        .agg(
            F.count("*").alias("total_accesos"),
            F.count_if("capacidad_sobrepasada").alias("eventos_criticos"),
        )
    )
    return counts_by_type.withColumns(
        {
            "porcentaje_trafico": percent(
                "total_accesos", single_partition_sum("total_accesos")
            ),
            "porcentaje_eventos": percent(
                "eventos_criticos", single_partition_sum("eventos_criticos")
            ),
        }
    )


def access_by_category(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count all accesses by catalog category, pre-aggregating by vehicle type because the join key is skewed."""
    aggregates = {
        "total_accesos": F.count("*"),
        "accesos_validos": F.count_if("is_valid"),
        "eventos_criticos": F.count_if("capacidad_sobrepasada"),
    }
    return (
        silver.groupBy("tipo_vehiculo")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .join(catalog, "tipo_vehiculo", "left")
        .groupBy(
            F.coalesce("categoria_general", F.lit(NO_CATEGORY)).alias(
                "categoria_general"
            )
        )
        .agg(*[F.sum(name).alias(name) for name in aggregates])
        .withColumn(
            "porcentaje",
            percent("total_accesos", single_partition_sum("total_accesos")),
        )
    )


def access_bar_distribution(silver: DataFrame) -> DataFrame:
    """Compute the valid access count, operating days and mean access hour for each barrier.

    The denominator is all accesses with a barrier, including invalid ones, so percentages may sum to less than 100.
    """
    valid_ts = F.when(F.col("is_valid"), F.col("ts"))
    # Hand-entered barrier numbers have unbounded cardinality, so the total uses a subquery, not a single-partition window.
    barrier_stats = materialize(
        silver.filter("barra_acceso IS NOT NULL")
        .groupBy("barra_acceso")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_valid").alias("total_accesos"),
            F.count_distinct(F.to_date(valid_ts)).alias("dias_operativo"),
            F.sum(F.hour(valid_ts)).alias("hours"),
        )
    )
    sorted_barriers = barrier_stats.filter("total_accesos > 0").orderBy(
        F.desc("total_accesos"), "barra_acceso"
    )
    return sorted_barriers.select(
        "barra_acceso",
        "total_accesos",
        "dias_operativo",
        ratio("hours", "total_accesos", digits=1).alias("hora_promedio"),
        percent("total_accesos", barrier_stats.agg(F.sum("rows")).scalar()).alias(
            "porcentaje"
        ),
    )
