"""Data quality reports: validity, errors, duplicates and constraint violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import zero_if_null, percent
from boomgate.functions.cleaning import is_invalid_flag
from boomgate.operators import constraints
from boomgate.operators.frames import (
    null_safe_join,
    union_with_label,
    single_partition_sum,
)
from boomgate.operators.silver import (
    DUPLICATE_MARKER,
    DUPLICATE_KEY,
    format_validation_errors,
)
from boomgate.schemas import FLAG_FIELDS


def validation_summary(silver: DataFrame) -> DataFrame:
    """Summarize a cleaning run in one row: validity, duplicates, distinct counts and date range."""
    # Two distinct counts expand each row threefold, so pre-aggregate by plate and type to shrink their input.
    vehicle_stats = silver.groupBy("placa", "tipo_vehiculo").agg(
        F.count("*").alias("rows"),
        F.count_if("is_valid").alias("valid"),
        F.min("fecha").alias("first"),
        F.max("fecha").alias("last"),
    )
    total_count = zero_if_null(F.sum("rows"))
    valid_count = zero_if_null(F.sum("valid"))
    return vehicle_stats.agg(
        total_count.alias("total_registros"),
        valid_count.alias("registros_validos"),
        (total_count - valid_count).alias("registros_invalidos"),
        zero_if_null(percent(valid_count, total_count)).alias("porcentaje_validez"),
        duplicate_total(silver).scalar().alias("duplicados_detectados"),
        F.count_distinct("tipo_vehiculo").alias("tipos_vehiculo_unicos"),
        F.count_distinct("placa").alias("placas_unicas"),
        F.concat(
            F.min("first").cast("string"), F.lit(" a "), F.max("last").cast("string")
        ).alias("rango_fechas"),
    )


def validity_share(silver: DataFrame) -> DataFrame:
    """Return the count and percentage of valid and invalid accesses."""
    counts = silver.groupBy("is_valid").agg(F.count("*").alias("cantidad"))
    return counts.withColumn(
        "porcentaje", percent("cantidad", single_partition_sum("cantidad"))
    ).orderBy(F.desc("is_valid"))


def error_breakdown(silver: DataFrame) -> DataFrame:
    """Count invalid accesses by combination of validation errors, most frequent first."""
    return (
        format_validation_errors(silver.filter("NOT is_valid"))
        .groupBy("validation_errors")
        .agg(F.count("*").alias("cantidad"))
        .orderBy(F.desc("cantidad"), "validation_errors")
    )


def unclear_flag_values(records: DataFrame) -> DataFrame:
    """Count unrecognized values in the raw yes/no fields, which silver treats as false."""
    invalid_flags = [
        F.when(
            is_invalid_flag(F.col(flag)),
            F.struct(F.lit(flag).alias("bandera"), F.col(flag).alias("valor")),
        )
        for flag in FLAG_FIELDS
    ]
    return (
        records.select(F.inline(F.array(*invalid_flags)))
        .filter("bandera IS NOT NULL")
        .groupBy("bandera", "valor")
        .agg(F.count("*").alias("cantidad"))
    )


def duplicate_total(silver: DataFrame) -> DataFrame:
    """Count the accesses marked as duplicates.

    If the marker column is missing, count rows that share a plate and timestamp, which is much cheaper than marking them.
    """
    if "duplicate_marker" in silver.columns:
        return silver.agg(F.count("duplicate_marker").alias("total_duplicados"))
    duplicate_groups = silver.groupBy(*DUPLICATE_KEY).count().filter("count > 1")
    return duplicate_groups.agg(zero_if_null(F.sum("count")).alias("total_duplicados"))


def sticker_log_validity(silver: DataFrame) -> DataFrame:
    """Compute the validity rate by parking sticker and logbook status."""
    return (
        silver.groupBy("engomado", "bitacora")
        .agg(F.count("*").alias("cantidad"), F.count_if("is_valid").alias("validos"))
        .select(
            F.when(F.col("engomado"), "Con Engomado")
            .otherwise("Sin Engomado")
            .alias("estado_engomado"),
            F.when(F.col("bitacora"), "Con Bitácora")
            .otherwise("Sin Bitácora")
            .alias("estado_bitacora"),
            "cantidad",
            "validos",
            percent("validos", "cantidad").alias("porcentaje_validos"),
        )
        .orderBy(F.desc("cantidad"))
    )


def _filter_latest_anomalous_groups(accesses: DataFrame, limit: int) -> DataFrame:
    """Filter to the latest ``limit`` (plate, timestamp) groups with an anomaly and add their duplicate markers."""
    groups = accesses.groupBy(*DUPLICATE_KEY).agg(
        F.when(F.count("*") > 1, DUPLICATE_MARKER).alias("duplicate_marker"),
        F.bool_and("is_valid").alias("all_valid"),
        F.min("bronce_id").alias("first_id"),
    )
    anomalous_groups = groups.filter("duplicate_marker IS NOT NULL OR NOT all_valid")
    latest_groups = anomalous_groups.orderBy(
        F.desc_nulls_first("ts"), "first_id"
    ).limit(limit)
    return null_safe_join(accesses, F.broadcast(latest_groups), DUPLICATE_KEY)


def latest_anomalies(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest invalid or duplicate accesses, with null timestamps first."""
    if "duplicate_marker" not in silver.columns:
        silver = _filter_latest_anomalous_groups(silver, limit)
    return (
        format_validation_errors(
            silver.filter("NOT is_valid OR duplicate_marker IS NOT NULL")
        )
        .select(
            "bronce_id",
            "ts",
            "placa",
            "tipo_vehiculo",
            "validation_errors",
            "duplicate_marker",
        )
        .orderBy(F.desc_nulls_first("ts"), "bronce_id")
        .limit(limit)
    )


def calendar_flag_conflicts(silver: DataFrame) -> DataFrame:
    """Find dates with conflicting holiday or vacation flags. A single true flag reclassifies a gold row."""
    flags = ["descanso_oficial", "vacacional"]
    return (
        silver.filter("is_valid AND fecha IS NOT NULL")
        .groupBy("fecha")
        .agg(
            F.count("*").alias("filas"),
            *[F.count_if(flag).alias(flag) for flag in flags]
        )
        .unpivot(["fecha", "filas"], flags, "bandera", "filas_si")
        .selectExpr("fecha", "bandera", "filas_si", "filas - filas_si AS filas_no")
        .filter("filas_si > 0 AND filas_no > 0")
        .withColumn("mayoria", F.expr("filas_si > filas_no"))
    )


def constraint_report(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count violations of each column rule, each domain rule and the catalog lookup in a single scan."""
    rules = {**constraints.COLUMN_RULES, **constraints.DOMAIN_RULES}
    counts_by_type = silver.groupBy("tipo_vehiculo").agg(
        F.count("*").alias("checked_rows"),
        *[
            F.count_if(F.expr(violation)).alias(name)
            for name, violation in rules.items()
        ]
    )
    rule_names = [*rules, "tipo_catalog"]
    return (
        counts_by_type.join(
            catalog.selectExpr("tipo_vehiculo", "true AS listed"),
            "tipo_vehiculo",
            "left",
        )
        .withColumn(
            "tipo_catalog",
            F.expr("IF(tipo_vehiculo IS NOT NULL AND listed IS NULL, checked_rows, 0)"),
        )
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("checked_rows", *rule_names)
            ]
        )
        .unpivot("checked_rows", rule_names, "rule_name", "failed_rows")
        .select(
            "rule_name",
            "checked_rows",
            "failed_rows",
            zero_if_null(percent("failed_rows", "checked_rows")).alias("porcentaje"),
            F.expr("failed_rows = 0").alias("passed"),
        )
    )


def gold_key_violations(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Find duplicate keys in the hourly and daily gold tables, caused by records with conflicting years."""
    return union_with_label(
        "tabla",
        {
            "gold_hourly_access": constraints.find_duplicate_keys(
                hourly, ["fecha", "hora", "tipo_vehiculo"]
            ),
            "gold_daily_occupancy": constraints.find_duplicate_keys(
                daily, ["fecha", "tipo_vehiculo"]
            ),
        },
    )
