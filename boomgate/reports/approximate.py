"""Approximate aggregations that use fixed-size sketches to avoid shuffling every plate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.operators.skew import find_hot_keys
from boomgate.reports.calendar import (
    TOTAL,
    expand_grouping_sets,
    get_valid_accesses_with_month,
)

# 2**14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def plate_sketches(silver: DataFrame) -> DataFrame:
    """Count valid accesses and build a HyperLogLog sketch of their plates per month and vehicle type."""
    return (
        get_valid_accesses_with_month(silver)
        .groupBy("month", "tipo_vehiculo")
        .agg(
            F.count("*").alias("total_accesos"),
            F.hll_sketch_agg("placa", SKETCH_BITS).alias("plates"),
        )
    )


def estimate_distinct_plates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per month, year and vehicle type by merging sketches from one or more loads."""
    return (
        expand_grouping_sets(sketches)
        .groupBy("periodo", "tipo_vehiculo")
        .agg(
            F.sum("total_accesos").alias("total_accesos"),
            F.hll_sketch_estimate(F.hll_union_agg("plates")).alias("placas_estimadas"),
        )
    )


def occupancy_thresholds(hourly: DataFrame) -> DataFrame:
    """Estimate the median and 75th percentile of hourly traffic, per vehicle type and overall."""
    return (
        hourly.withColumn(
            "tipo_vehiculo", F.explode(F.array("tipo_vehiculo", F.lit(TOTAL)))
        )
        .groupBy("tipo_vehiculo")
        .agg(
            F.count("*").alias("filas"),
            F.percentile_approx(
                "total_accesos", [0.5, 0.75], PERCENTILE_ACCURACY
            ).alias("limits"),
        )
        .selectExpr(
            "*", "stack(2, 50, limits[0], 75, limits[1]) AS (percentil, umbral)"
        )
        .select("tipo_vehiculo", "percentil", "filas", "umbral")
    )


def frequent_plates(silver: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy-hitter plates (at least ``1 / one_in`` of valid accesses) using a fixed number of counters."""
    heavy_hitters = find_hot_keys(silver.filter("is_valid"), ["placa"], one_in)
    return heavy_hitters.selectExpr(
        "placa", "count AS accesos_estimados", "total AS total_accesos"
    )
