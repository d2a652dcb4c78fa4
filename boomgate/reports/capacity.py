"""When the lot is busy or over capacity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boomgate.functions.alerts import alert_level
from boomgate.functions.arithmetic import percent, ratio
from boomgate.functions.calendar import epoch_hour, epoch_hour_to_timestamp, is_weekend
from boomgate.operators import views
from boomgate.operators.gold import HOURLY_KEY
from boomgate.storage.scratch import materialize

_HOURLY_COUNT_COLUMNS = (*HOURLY_KEY, "total_accesos", "capacidad_sobrepasada_count")

# Episodes are first found within blocks of this many hours, each in its own task.
EPISODE_BLOCK_HOURS = 24 * 28


def top_critical_hours(hourly: DataFrame, limit: int = 20) -> DataFrame:
    """The hours with the most over-capacity events, then the most traffic, with their alert level."""
    return (
        hourly.select(*_HOURLY_COUNT_COLUMNS)
        .orderBy(
            F.desc("capacidad_sobrepasada_count"), F.desc("total_accesos"), *HOURLY_KEY
        )
        .limit(limit)
        .withColumn(
            "nivel_alerta",
            alert_level(F.col("total_accesos"), F.col("capacidad_sobrepasada_count")),
        )
    )


def top_hours_status(hourly: DataFrame, limit: int = 10) -> DataFrame:
    """The most strained hours, each simply marked as critical or fine."""
    # Both labels begin with a space.
    status = F.when(F.col("capacidad_sobrepasada_count") > 0, " CRÍTICO").otherwise(
        " OK"
    )
    return top_critical_hours(hourly, limit).select(
        *_HOURLY_COUNT_COLUMNS, status.alias("estado")
    )


def critical_only_top(hourly: DataFrame, limit: int = 10) -> DataFrame:
    """The hours with the most over-capacity events, leaving out those that had none."""
    return top_critical_hours(
        hourly.filter("capacidad_sobrepasada_count > 0"), limit
    ).select(*_HOURLY_COUNT_COLUMNS)


def peak_hours(hourly: DataFrame, limit: int = 15) -> DataFrame:
    """The most strained combinations of hour of day and vehicle type, over all dates."""
    return (
        hourly.groupBy("hora", "tipo_vehiculo")
        .agg(
            F.count("*").alias("dias_con_datos"),
            ratio(F.sum("total_accesos"), F.count("*")).alias("promedio_accesos"),
            F.max("total_accesos").alias("maximo_accesos"),
            F.sum("capacidad_sobrepasada_count").alias("eventos_criticos"),
        )
        .orderBy(
            F.desc("eventos_criticos"),
            F.desc("promedio_accesos"),
            "hora",
            "tipo_vehiculo",
        )
        .limit(limit)
    )


def critical_hours_report(hourly: DataFrame, limit: int = 20) -> DataFrame:
    """The latest over-capacity hours with their occupancy grade."""
    return (
        views.critical_hours(hourly)
        .orderBy(F.desc("fecha"), F.desc("hora"), "tipo_vehiculo", "anio")
        .limit(limit)
    )


def critical_hours_recommendation(hourly: DataFrame, limit: int = 10) -> DataFrame:
    """The hours of day in which capacity is exceeded most heavily, and the vehicle types affected.

    ``dias_criticos`` counts hourly rows, so a date counts once for each type.
    """
    return (
        hourly.filter("capacidad_sobrepasada_count > 0")
        .groupBy("hora")
        .agg(
            F.count("*").alias("dias_criticos"),
            ratio(F.sum("capacidad_sobrepasada_count"), F.count("*")).alias(
                "promedio_eventos_criticos"
            ),
            F.array_join(F.sort_array(F.collect_set("tipo_vehiculo")), ", ").alias(
                "tipos_afectados"
            ),
        )
        .orderBy(F.desc("promedio_eventos_criticos"), "hora")
        .limit(limit)
    )


def expansion_by_period(daily: DataFrame) -> DataFrame:
    """The over-capacity rate for each combination of holiday and vacation: when is more space needed?"""
    period = (
        F.when(F.col("vacacional"), "Período Vacacional")
        .when(F.col("descanso_oficial"), "Descanso Oficial")
        .otherwise("Período Lectivo Normal")
    )
    return (
        daily.groupBy("descanso_oficial", "vacacional", period.alias("periodo"))
        .agg(
            F.sum("total_accesos").alias("total_accesos"),
            F.sum("capacidad_sobrepasada_events").alias("eventos_criticos"),
        )
        .withColumn("porcentaje_critico", percent("eventos_criticos", "total_accesos"))
        .orderBy(F.desc("eventos_criticos"))
    )


def hourly_congestion(hourly: DataFrame) -> DataFrame:
    """Average accesses in each hour of day, and the 24 hours ranked by their traffic."""
    hours = hourly.groupBy("hora").agg(
        F.sum("total_accesos").alias("total_accesos"),
        F.count_distinct("fecha").alias("dias_unicos"),
    )
    return hours.withColumns(
        {
            "promedio_accesos": ratio("total_accesos", "dias_unicos"),
            "puesto": F.row_number().over(
                Window.orderBy(F.desc("total_accesos"), "hora")
            ),
        }
    )


def _merge_adjacent_intervals(spans: DataFrame, among: Column) -> DataFrame:
    """Merge spans that follow each other without a gap and have the same value of ``among``."""
    covered = F.sum(F.expr("stop - start")).over(
        Window.partitionBy("among").orderBy("start")
    )
    return (
        spans.withColumn("among", among)
        # The hours left uncovered so far stay the same exactly as long as there is no gap.
        .withColumn("uncovered", F.col("stop") - covered)
        .groupBy("among", "uncovered")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("total_accesos").alias("total_accesos"),
            F.sum("eventos_criticos").alias("eventos_criticos"),
        )
    )


def overcapacity_episodes(
    hourly: DataFrame, block_hours: int = EPISODE_BLOCK_HOURS
) -> DataFrame:
    """Runs of consecutive clock hours with an over-capacity event: how long the lot stays full."""
    critical = (
        hourly.groupBy(epoch_hour("fecha", "hora").alias("start"))
        .agg(
            F.sum("total_accesos").alias("total_accesos"),
            F.sum("capacidad_sobrepasada_count").alias("eventos_criticos"),
        )
        .filter("eventos_criticos > 0")
        .withColumn("stop", F.col("start") + 1)
    )
    pieces = _merge_adjacent_intervals(critical, F.floor(F.col("start") / block_hours))
    # Only pieces at the edge of a block, at most two of each, meet to be joined with their neighbours.
    inside_block = F.expr(
        f"pmod(start, {block_hours}) > 0 AND pmod(stop, {block_hours}) > 0"
    )
    return _merge_adjacent_intervals(
        pieces, F.when(inside_block, F.col("start"))
    ).select(
        epoch_hour_to_timestamp("start").alias("inicio"),
        epoch_hour_to_timestamp("stop").alias("fin"),
        F.expr("bigint(stop - start)").alias("horas"),
        "total_accesos",
        "eventos_criticos",
    )


def hourly_outliers(silver: DataFrame, deviations: int = 3) -> DataFrame:
    """Abnormally busy clock hours, and the pass (``ronda``) of sigma clipping that removes each.

    An hour is compared with the same hour of other weekdays, or of other weekend days. Each pass removes
    the hours above mean plus ``deviations`` standard deviations of those that remain, until none is, so
    that a huge surge can't hide a smaller one. Since only the busiest hours are ever removed, running
    sums over the distinct counts give the statistics of every pass, and no pass needs a job of its own.
    """
    peers = ["hour", "weekend"]
    hours = materialize(
        silver.filter("is_valid")
        .groupBy(F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
        .agg(F.count("*").alias("total_accesos"))
        .withColumn("weekend", is_weekend("day"))
    )
    up_to = Window.partitionBy(*peers).orderBy("total_accesos")
    total = F.col("total_accesos").cast("decimal(14,0)")
    frequency = F.col("count")
    # A level is a distinct count, with the number, sum and sum of squares of the counts up to it.
    level = F.struct(
        F.col("total_accesos").alias("top"),
        F.sum(frequency).over(up_to).alias("n"),
        F.sum(frequency * total).over(up_to).alias("sum"),
        F.sum(frequency * total * total).over(up_to).alias("squares"),
    )

    def exceeds(count: Column, rest: Column) -> Column:
        """count > mean + deviations * stddev, multiplied out so that it is exact."""
        excess = rest["n"] * count - rest["sum"]
        spread = rest["n"] * rest["squares"] - rest["sum"] * rest["sum"]
        return (excess > 0) & (excess * excess > spread * deviations**2)

    def open_next_pass(passes: Column, lower: Column) -> Column:
        """A new pass starts at the first level that the current one spares, if it removed anything."""
        current = F.element_at(passes, -1)
        spared = exceeds(current["top"], current) & ~exceeds(lower["top"], current)
        return F.when(spared, F.array_append(passes, lower)).otherwise(passes)

    # A peer group has at most one level per calendar day, and there are 48 groups.
    ceilings = (
        hours.groupBy(*peers, "total_accesos")
        .count()
        .select(*peers, level.alias("level"))
        .groupBy(*peers)
        .agg(F.sort_array(F.collect_list("level"), asc=False).alias("levels"))
        .select(
            *peers,
            F.aggregate("levels", F.array(F.get("levels", 0)), open_next_pass)[
                "top"
            ].alias("ceilings"),
        )
    )
    return (
        hours.join(ceilings, peers)
        .filter("total_accesos > array_min(ceilings)")
        .select(
            epoch_hour_to_timestamp(epoch_hour("day", "hour")).alias("inicio"),
            "total_accesos",
            F.expr("size(filter(ceilings, ceiling -> ceiling >= total_accesos))").alias(
                "ronda"
            ),
        )
    )
