"""Queries that train models on earlier accesses and apply them to later ones."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import wall_clock
from boomgate.models import demand, occupancy, overcapacity, segments, vehicle_type
from boomgate.operators.silver import normalize_vehicle_types
from boomgate.plans import inputs
from boomgate.storage.scratch import materialize

HOLDOUT_START = datetime(2025, 1, 1)


def _is_holdout(time_col: str) -> Column:
    return F.col(time_col) >= wall_clock(HOLDOUT_START)


def overcapacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted overcapacity probability and the actual label for each holdout access."""
    valid_df = inputs.cleaned(spark, data_dir).filter("is_valid")
    model = overcapacity.fit(valid_df.filter(~_is_holdout("ts")))
    scored_df = valid_df.filter(_is_holdout("ts")).withColumn(
        "probabilidad", model.probability()
    )
    return scored_df.select("bronce_id", "capacidad_sobrepasada", "probabilidad")


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual access counts for each holdout date."""
    daily_totals = materialize(
        demand.compute_daily_totals(inputs.cleaned(spark, data_dir))
    )
    model = demand.fit(daily_totals.filter(~_is_holdout("fecha")))
    return daily_totals.filter(_is_holdout("fecha")).withColumn(
        "pronostico", model.forecast()
    )


def plate_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates with at least ten accesses into five segments by time-of-day usage."""
    return segments.segment(
        segments.build_usage_profiles(inputs.cleaned(spark, data_dir))
    ).drop("profile")


def vehicle_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the vehicle type for accesses missing one ("faltante") and for the holdout test set ("prueba")."""
    accesses = normalize_vehicle_types(inputs.records(spark, data_dir))
    is_labeled = F.isnull("type_error")
    is_missing = F.isnull("tipo_vehiculo")
    is_holdout = _is_holdout("raw_loaded_at")
    split_name = (
        F.when(is_missing, "faltante")
        .when(is_labeled & is_holdout, "prueba")
        .when(is_labeled, "entrenamiento")
    )
    split_df = materialize(
        accesses.select(
            "bronce_id", split_name.alias("conjunto"), "tipo_vehiculo", "placa"
        )
    )
    model = vehicle_type.fit(split_df.filter("conjunto = 'entrenamiento'"))
    return model.suggest(split_df.filter("conjunto <> 'entrenamiento'")).drop("placa")


def lot_occupancy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly lot occupancy and the number of spaces needed to eliminate overcapacity events."""
    return occupancy.estimate_occupancy(inputs.cleaned(spark, data_dir))
