"""Star schema for valid accesses: a fact table with a vehicle dimension and a date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.calendar import weekday_name
from boomgate.functions.cleaning import normalize_plate
from boomgate.operators.skew import salted_join
from boomgate.schemas import NO_CATEGORY


def _prepare_valid_accesses(silver_df: DataFrame) -> DataFrame:
    derived_cols = {
        "placa_norm": normalize_plate("placa"),
        "fecha": F.to_date("ts"),
        "hora": F.hour("ts"),
    }
    return silver_df.filter("is_valid").withColumns(derived_cols)


def build_vehicle_dimension(silver_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per normalised plate with its most frequent type. Surrogate keys are stable only once written."""
    return (
        _prepare_valid_accesses(silver_df)
        .groupBy("placa_norm", "tipo_vehiculo")
        .agg(
            F.count("*").alias("accesses"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
        .groupBy("placa_norm")
        .agg(
            F.expr("min_by(tipo_vehiculo, struct(-accesses, tipo_vehiculo))").alias(
                "tipo_habitual"
            ),
            F.min("first").alias("primer_acceso"),
            F.max("last").alias("ultimo_acceso"),
        )
        .join(
            catalog_df.selectExpr(
                "tipo_vehiculo AS tipo_habitual", "categoria_general"
            ),
            "tipo_habitual",
            "left",
        )
        .fillna(NO_CATEGORY, "categoria_general")
        .withColumn("vehiculo_id", F.monotonically_increasing_id())
    )


def build_date_dimension(silver_df: DataFrame) -> DataFrame:
    """Return one row per date with a valid access, flagged as holiday or vacation if any of those accesses is."""
    flag_aggs = [
        F.bool_or(flag).alias(flag) for flag in ("descanso_oficial", "vacacional")
    ]
    return (
        _prepare_valid_accesses(silver_df)
        .groupBy("fecha")
        .agg(weekday_name("fecha").alias("dia_semana"), *flag_aggs)
    )


def build_access_facts(silver_df: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """Return one row per valid access. The join is salted because a shared pass heavily skews the join key."""
    facts_df = _prepare_valid_accesses(silver_df).select(
        "bronce_id",
        "placa_norm",
        "fecha",
        "hora",
        "barra_acceso",
        "capacidad_sobrepasada",
    )
    vehicle_ids_df = vehicles_df.select("placa_norm", "vehiculo_id")
    return salted_join(
        facts_df, vehicle_ids_df, ["placa_norm"], "inner", spread_by="bronce_id"
    ).drop("placa_norm")
