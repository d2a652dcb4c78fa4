"""Traffic over time: by hour, weekday, day type, month and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import percent, ratio
from boomgate.functions.calendar import DAY_BANDS, is_weekend, time_band
from boomgate.operators.gold import HOURLY_KEY

TOTAL = "TOTAL"


def _daily_row_aggregates(condition: Column) -> list[Column]:
    """Build row count, mean and total access, and over-capacity aggregates for daily rows matching ``condition``."""
    row_count = F.count_if(condition)
    total_accesses = F.sum(F.when(condition, F.col("total_accesos")))
    return [
        row_count.alias("registros"),
        ratio(total_accesses, row_count).alias("promedio_accesos"),
        total_accesses.alias("total_accesos"),
        F.sum(F.when(condition, F.col("capacidad_sobrepasada_events"))).alias(
            "eventos_criticos"
        ),
    ]


def _per_date_aggregates() -> list[Column]:
    day_count = F.count_distinct("fecha")
    total_accesses = F.sum("total_accesos")
    return [
        day_count.alias("dias_unicos"),
        total_accesses.alias("total_accesos"),
        ratio(total_accesses, day_count).alias("promedio_por_dia"),
    ]


def hourly_listing(hourly: DataFrame) -> DataFrame:
    """Return all hourly rows in chronological order."""
    return hourly.orderBy(*HOURLY_KEY)


def daily_listing(daily: DataFrame) -> DataFrame:
    """Return the metrics for all daily rows, latest date first."""
    return daily.drop("descanso_oficial", "vacacional").orderBy(
        F.desc("fecha"), "tipo_vehiculo", "anio"
    )


def hour_band_pattern(silver: DataFrame) -> DataFrame:
    """Count valid accesses by hour of day. This report uses five time bands, with night starting at 18:00."""
    band = time_band(F.hour("ts"), DAY_BANDS[:-1], night="Nocturno")
    return (
        silver.filter("is_valid")
        .groupBy(F.hour("ts").alias("hora"))
        .agg(
            band.alias("franja"),
            F.count("*").alias("total_accesos"),
            F.count_distinct(F.to_date("ts")).alias("dias_unicos"),
        )
        .orderBy("hora")
    )


def weekday_occupancy(daily: DataFrame) -> DataFrame:
    """Aggregate traffic by day of week and vehicle type. ``orden`` is the sort key, starting from Monday."""
    return (
        daily.groupBy(
            "dia_semana", "tipo_vehiculo", (F.weekday("fecha") + 1).alias("orden")
        )
        .agg(*_daily_row_aggregates(F.lit(True)))
        .withColumnRenamed("registros", "dias_unicos")
        .orderBy("orden", F.desc("total_accesos"))
    )


def holiday_vs_normal(daily: DataFrame) -> DataFrame:
    """Compare official holidays with normal days. Both rows are returned even if a day type has no data."""
    day_types = {
        "Descanso Oficial": F.col("descanso_oficial"),
        "Día Normal": ~F.col("descanso_oficial"),
    }
    metric_structs = [
        F.struct(F.lit(label).alias("tipo_dia"), *_daily_row_aggregates(condition))
        for label, condition in day_types.items()
    ]
    return daily.agg(F.array(*metric_structs).alias("classes")).select(
        F.inline("classes")
    )


def vacation_vs_term(daily: DataFrame) -> DataFrame:
    """Compare traffic during vacation periods and academic terms."""
    period = F.when(F.col("vacacional"), "Período Vacacional").otherwise(
        "Período Lectivo"
    )
    return daily.groupBy(period.alias("periodo")).agg(
        *_daily_row_aggregates(F.lit(True))
    )


def weekday_vs_weekend(daily: DataFrame) -> DataFrame:
    """Compare average daily traffic on weekdays and weekends."""
    day_type = F.when(is_weekend("fecha"), "Fin de semana").otherwise("Lunes a viernes")
    return daily.groupBy(day_type.alias("tipo_dia")).agg(*_per_date_aggregates())


def yearly_trend(daily: DataFrame) -> DataFrame:
    """Aggregate traffic by reported year (``anio``) and vehicle type, latest year first."""
    event_count = F.sum("capacidad_sobrepasada_events").alias("eventos_criticos")
    yearly = daily.groupBy("anio", "tipo_vehiculo").agg(
        *_per_date_aggregates(), event_count
    )
    return yearly.orderBy(F.desc("anio"), F.desc("total_accesos"))


def holiday_reduction(daily: DataFrame) -> DataFrame:
    """Compute the percentage decrease in average daily traffic on official holidays."""
    daily_totals = daily.groupBy("fecha").agg(
        F.sum("total_accesos").alias("total"),
        F.bool_or("descanso_oficial").alias("off"),
    )
    totals = daily_totals.selectExpr(
        "count_if(off) AS dias_descanso",
        "count_if(NOT off) AS dias_normales",
        "sum(total) FILTER (WHERE off) AS on_holidays",
        "sum(total) FILTER (WHERE NOT off) AS on_normal_days",
    )
    # Scale both means by the product of the day counts so they remain integers.
    scaled_normal_mean = F.expr("on_normal_days * dias_descanso")
    scaled_holiday_mean = F.expr("on_holidays * dias_normales")
    return totals.select(
        "dias_descanso",
        "dias_normales",
        ratio("on_holidays", "dias_descanso").alias("promedio_descanso"),
        ratio("on_normal_days", "dias_normales").alias("promedio_normal"),
        percent(scaled_normal_mean - scaled_holiday_mean, scaled_normal_mean).alias(
            "reduccion_porcentaje"
        ),
    )


def daily_consolidated_report(daily: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest daily rows, labelled as holiday, vacation or normal."""
    day_type = (
        F.when(F.col("descanso_oficial"), "🔴 Descanso Oficial")
        .when(F.col("vacacional"), "🟠 Período Vacacional")
        .otherwise("🟢 Normal")
    )
    report_columns = [
        "dia_semana",
        "total_accesos",
        "capacidad_sobrepasada_events",
        "pico_hora",
        "pico_valor",
    ]
    return (
        daily.select(
            "fecha",
            "tipo_vehiculo",
            "anio",
            *report_columns,
            day_type.alias("tipo_dia"),
        )
        .orderBy(F.desc("fecha"), "tipo_vehiculo", "anio")
        .limit(limit)
    )


def executive_daily(daily: DataFrame, limit: int = 30) -> DataFrame:
    """Return one summary row for each of the latest dates, in descending order."""
    hourly_avg_hundredths = F.round(F.col("promedio_accesos_hora") * 100).cast("bigint")
    return (
        daily.groupBy("fecha")
        .agg(
            F.count_distinct("tipo_vehiculo").alias("tipos_vehiculos"),
            F.sum("total_accesos").alias("total_accesos"),
            F.max("pico_valor").alias("maximo_por_hora"),
            ratio(F.sum(hourly_avg_hundredths), F.count("*") * 100).alias(
                "promedio_por_hora"
            ),
            F.count_if(F.col("capacidad_sobrepasada_events") > 0).alias(
                "tipos_con_capacidad_sobrepasada"
            ),
        )
        .orderBy(F.desc("fecha"))
        .limit(limit)
    )


def get_valid_accesses_with_month(silver: DataFrame) -> DataFrame:
    """Return valid accesses with a ``month`` column: the access date truncated to the first of the month."""
    return silver.filter("is_valid").withColumn(
        "month", F.trunc(F.to_date("ts"), "month")
    )


def expand_grouping_sets(monthly: DataFrame) -> DataFrame:
    """Explode each row into month, year and all-time grouping sets, for its vehicle type and for all types."""
    periods = f"array(left(string(month), 7), left(string(month), 4), '{TOTAL}')"
    return monthly.withColumn("periodo", F.explode(F.expr(periods))).withColumn(
        "tipo_vehiculo", F.explode(F.array("tipo_vehiculo", F.lit(TOTAL)))
    )


def traffic_rollup(silver: DataFrame) -> DataFrame:
    """Roll up accesses, events and exact distinct plate and day counts by month, year and type, with subtotals."""
    valid_accesses = get_valid_accesses_with_month(silver).withColumn(
        "day", F.to_date("ts")
    )
    group_keys = ["month", "tipo_vehiculo"]
    # Pre-aggregate by plate and by day in a single scan so that only the aggregated rows are exploded.
    pre_aggregated = valid_accesses.groupingSets(
        [[*group_keys, "placa"], [*group_keys, "day"]], *group_keys, "placa", "day"
    ).agg(
        F.count("*").alias("accesses"),
        F.count_if("capacidad_sobrepasada").alias("events"),
    )
    # Each plate now has one row per month and type. Co-locate them first to avoid shuffling the exploded rows.
    return (
        expand_grouping_sets(pre_aggregated.repartition("placa", "day"))
        .groupBy("periodo", "tipo_vehiculo", "placa", "day")
        .agg(F.sum("accesses").alias("accesses"), F.sum("events").alias("events"))
        .groupBy("periodo", "tipo_vehiculo")
        .agg(
            F.expr("sum(accesses) FILTER (WHERE day IS NOT NULL)").alias(
                "total_accesos"
            ),
            F.expr("sum(events) FILTER (WHERE day IS NOT NULL)").alias(
                "eventos_criticos"
            ),
            F.count("placa").alias("placas_unicas"),
            F.count("day").alias("dias_unicos"),
        )
    )
