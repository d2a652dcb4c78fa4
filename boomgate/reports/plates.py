"""Per-plate reports. The plate key can be heavily skewed by a shared visitor pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import zero_if_null, percent
from boomgate.functions.calendar import seconds_between
from boomgate.functions.cleaning import normalize_plate
from boomgate.functions.text import strip
from boomgate.operators.components import connected_components
from boomgate.operators.ordering import with_sequence_columns
from boomgate.operators.skew import with_group_aggregates, flag_duplicate_keys
from boomgate.storage.scratch import Scratch, materialize


def top_plates(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return the plates with the most valid accesses.

    The vehicle type comes from each plate's first record, valid or not. Plates are ranked by count first,
    so the more expensive aggregates are computed only for the top plates.
    """
    top_counts = (
        silver.filter("is_valid")
        .groupBy("placa")
        .count()
        .orderBy(F.desc("count"), "placa")
        .limit(limit)
    )
    valid_ts = F.when(F.col("is_valid"), F.col("ts"))
    return (
        silver.join(F.broadcast(top_counts), "placa", "left_semi")
        .groupBy("placa", "tipo_vehiculo", F.to_date(valid_ts).alias("day"))
        .agg(
            F.count(valid_ts).alias("accesses"),
            F.min(valid_ts).alias("first"),
            F.max(valid_ts).alias("last"),
            F.min("bronce_id").alias("first_id"),
        )
        .groupBy("placa")
        .agg(
            F.sum("accesses").alias("total_accesos"),
            F.count_distinct("day").alias("dias_unicos"),
            F.min("first").alias("primer_acceso"),
            F.max("last").alias("ultimo_acceso"),
            F.min_by("tipo_vehiculo", "first_id").alias("tipo_vehiculo"),
        )
        .orderBy(F.desc("total_accesos"), "placa")
        .limit(limit)
    )


def unusual_hours(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent plates with a valid access between 23:00 and 05:00."""
    group_cols = ["fecha", "hora", "placa", "tipo_vehiculo"]
    return (
        silver.filter("is_valid AND hour(ts) NOT BETWEEN 5 AND 22")
        .withColumns({"fecha": F.to_date("ts"), "hora": F.hour("ts")})
        .groupBy(*group_cols)
        .agg(F.count("*").alias("cantidad"))
        .orderBy(F.desc("fecha"), *group_cols[1:])
        .limit(limit)
    )


def sticker_and_top_plate_share(silver: DataFrame) -> DataFrame:
    """Compute the share of valid accesses with a sticker and the share from the top ten plates."""
    plate_counts = materialize(
        silver.filter("is_valid")
        .groupBy("placa")
        .agg(F.count("*").alias("n"), F.count_if("engomado").alias("stickers"))
    )
    top_ten_total = (
        plate_counts.select("n")
        .orderBy(F.desc("n"))
        .limit(10)
        .agg(zero_if_null(F.sum("n")))
        .scalar()
    )
    return (
        plate_counts.agg(
            zero_if_null(F.sum("n")).alias("total_accesos"),
            zero_if_null(F.sum("stickers")).alias("accesos_con_engomado"),
        )
        .withColumn("accesos_top10", top_ten_total)
        .withColumns(
            {
                "porcentaje_engomado": percent("accesos_con_engomado", "total_accesos"),
                "porcentaje_top10": percent("accesos_top10", "total_accesos"),
            }
        )
    )


def return_gaps(silver: DataFrame) -> DataFrame:
    """Summarize the seconds between consecutive visits per plate. Very short gaps indicate a shared pass."""
    visits = (
        silver.filter("is_valid")
        .select(normalize_plate("placa").alias("placa_norm"), "ts")
        .distinct()
    )
    with Scratch(silver.sparkSession) as scratch:
        ordered = with_sequence_columns(visits, ["placa_norm"], ["ts"], scratch)
        gaps = ordered.withColumn(
            "gap", seconds_between(F.col("ts"), F.col("following"))
        )
        # The median buffers one counter per distinct gap. A plate's gaps sum to the recorded time span, so even
        # the most frequent plate has fewer than sqrt(2 * span) distinct gaps: 18,000 over five years.
        plate_stats = gaps.groupBy("placa_norm").agg(
            F.count("*").alias("visitas"),
            F.max("ts").alias("ultima_visita"),
            F.min("gap").alias("intervalo_minimo"),
            F.median("gap").alias("intervalo_mediano"),
            F.max("gap").alias("intervalo_maximo"),
        )
        return materialize(plate_stats)


def variant_groups(silver: DataFrame) -> DataFrame:
    """Group plate variants that are linked, directly or transitively, by a shared photo and timestamp."""
    photo_key = ["ts", "foto"]
    with Scratch(silver.sparkSession) as scratch:
        readings = scratch.materialize(
            silver.filter("is_valid").select(
                "bronce_id", *photo_key, normalize_plate("placa").alias("placa_norm")
            )
        )
        duplicates = flag_duplicate_keys(
            readings.filter(strip("foto") != ""), photo_key, spread_by="bronce_id"
        ).filter("repeated")
        variants = scratch.materialize(
            duplicates.select(*photo_key, "placa_norm").distinct()
        )
        # An edge from each variant to the photo's minimum plate connects them all without generating every pair.
        edges = with_group_aggregates(
            variants,
            photo_key,
            {"smallest": F.min("placa_norm")},
            spread_by="placa_norm",
        )
        components = connected_components(edges.select("placa_norm", "smallest")).toDF(
            "placa_norm", "grupo"
        )
        members = materialize(
            components.join(readings.groupBy("placa_norm").count(), "placa_norm")
        )
    aggregates = {"placas_en_grupo": F.count("*"), "accesos_grupo": F.sum("count")}
    return with_group_aggregates(
        members, ["grupo"], aggregates, spread_by="placa_norm"
    ).drop("count")
