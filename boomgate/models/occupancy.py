"""Estimates of hourly parking occupancy and capacity shortfall.

The barriers record entries only and the lot size is unknown, so occupancy and capacity are both estimated.
Stay durations follow a configurable log-normal distribution. Capacity is the occupancy threshold that best
separates the hours guards flagged as over capacity from the unflagged hours.
"""

import json
from math import ceil, exp, log
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import percent
from boomgate.functions.calendar import clock_hour, epoch_hour_to_timestamp
from boomgate.functions.cleaning import normalize_plate
from boomgate.functions.text import strip
from boomgate.operators.frames import single_partition_sum
from boomgate.storage.scratch import materialize

# Decimal places kept for survival probabilities. The curve is truncated where the probability rounds to zero.
SHARE_DECIMALS = 6
EVENT_PERCENTAGES = (50, 90, 99)


def compute_survival_curve(median_stay_hours: float, spread: float) -> list[float]:
    """Return the fraction of an hour's arrivals still parked at the end of that hour and of each later hour."""
    log_stay_dist = NormalDist(log(median_stay_hours), spread)
    max_stay_hours = exp(log_stay_dist.inv_cdf(1 - 0.5 * 10**-SHARE_DECIMALS))
    return [
        1 - log_stay_dist.cdf(log(hours + 0.5)) for hours in range(ceil(max_stay_hours))
    ]


def count_hourly_entries(accesses: DataFrame) -> DataFrame:
    """Count vehicle entries per clock hour, deduplicated by timestamp and photo (or plate, if there is no photo)."""
    vehicle_key = F.when(strip("foto") != "", F.col("foto")).otherwise(
        normalize_plate("placa")
    )
    return (
        accesses.filter("is_valid")
        .groupBy("ts", vehicle_key)
        .agg(F.bool_or("capacidad_sobrepasada").alias("flagged"))
        .groupBy(clock_hour("ts").alias("hour"))
        .agg(F.count("*").alias("entries"), F.count_if("flagged").alias("events"))
    )


def _estimate_capacity(hourly: DataFrame) -> DataFrame:
    """Return one row with the occupancy threshold that misclassifies the fewest hours."""
    # Classifying an occupancy level as "not full" is correct for its unflagged hours and wrong for its flagged ones.
    levels = hourly.groupBy("vehiculos_estimados").agg(
        F.expr("sum(IF(eventos_criticos > 0, -1, 1))").alias("gain")
    )
    # The unpartitioned window is safe: there is one row per distinct occupancy, far fewer than one per hour.
    scored = levels.withColumn(
        "score", F.sum("gain").over(Window.orderBy("vehiculos_estimados"))
    )
    return scored.agg(
        F.max_by("vehiculos_estimados", F.struct("score", "vehiculos_estimados"))
    )


def _recommend_capacity(hourly: DataFrame) -> DataFrame:
    """Return one row with the extra spaces that prevent each percentage of events, and the misclassification rate."""
    levels = hourly.groupBy("espacios_faltantes").agg(
        F.sum("eventos_criticos").alias("events"),
        F.count("*").alias("hours"),
        F.expr(
            "count_if((vehiculos_estimados > capacidad_estimada) <> (eventos_criticos > 0))"
        ).alias("misjudged"),
    )
    totals = {
        "ended": F.sum("events").over(Window.orderBy("espacios_faltantes")),
        "total": single_partition_sum("events"),
    }
    return levels.withColumns(totals).agg(
        *[
            F.expr(
                f"min(IF(100 * ended >= {pct} * total, espacios_faltantes, NULL))"
            ).alias(f"espacios_para_{pct}")
            for pct in EVENT_PERCENTAGES
        ],
        F.max("espacios_faltantes").alias("espacios_adicionales"),
        percent(F.sum("misjudged"), F.sum("hours")).alias(
            "porcentaje_horas_mal_juzgadas"
        ),
    )


def estimate_occupancy(
    accesses: DataFrame, median_stay_hours: float = 3.0, spread: float = 0.6
) -> DataFrame:
    """Estimate occupancy, returning one row per clock hour with at least one vehicle in the lot.

    ``espacios_faltantes`` is the hour's excess over ``capacidad_estimada``: 0 without an over-capacity
    event, otherwise at least 1. The trailing columns are constant across rows. ``espacios_para_50``, ``_90`` and
    ``_99`` are the extra spaces that would have prevented that percentage of events, and ``espacios_adicionales``
    all of them. ``porcentaje_horas_mal_juzgadas`` measures reliability: the percentage of hours with entries in
    which the estimate and the guards disagree on whether the lot was full.
    """
    survival_curve = F.from_json(
        F.lit(json.dumps(compute_survival_curve(median_stay_hours, spread))),
        "array<double>",
    )
    expected_parked = F.col("entries") * F.col("share").cast(
        f"decimal({SHARE_DECIMALS + 1}, {SHARE_DECIMALS})"
    )
    hourly = materialize(
        count_hourly_entries(accesses)
        .select("*", F.posexplode(survival_curve).alias("elapsed", "share"))
        .groupBy(epoch_hour_to_timestamp(F.expr("hour + elapsed")).alias("inicio"))
        .agg(
            F.expr("sum(IF(elapsed = 0, entries, 0))").alias("entradas"),
            F.expr("sum(IF(elapsed = 0, events, 0))").alias("eventos_criticos"),
            F.round(F.sum(expected_parked)).cast("bigint").alias("vehiculos_estimados"),
        )
        .filter("entradas > 0 OR vehiculos_estimados > 0")
    )
    # Exclude hours without entries: they have no accesses to flag, so they carry no information about capacity.
    capacity = _estimate_capacity(hourly.filter("entradas > 0")).first()[0]
    shortfall = F.expr(
        "IF(eventos_criticos > 0, greatest(vehiculos_estimados - capacidad_estimada, 1), 0)"
    )
    with_capacity = hourly.withColumn(
        "capacidad_estimada", F.lit(capacity).cast("bigint")
    )
    estimates = with_capacity.withColumn("espacios_faltantes", shortfall)
    advice = _recommend_capacity(estimates.filter("entradas > 0"))
    return estimates.withColumn("advice", advice.select(F.struct("*")).scalar()).select(
        *estimates.columns, "advice.*"
    )
