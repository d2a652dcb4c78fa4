"""Queries for the full silver layer and for each individual cleaning rule."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.cleaning import normalize_plate
from boomgate.operators import silver
from boomgate.plans import inputs
from boomgate.plans.layer_sql import DOCUMENT_LAYER_CTES, RECORD_LAYER_CTES, band
from boomgate.schemas import FLAG_FIELDS, INTEGER_FIELDS, RAW_FIELDS
from boomgate.sources.documents import with_raw_fields

logger = logging.getLogger(__name__)


def silver_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw access, typed and validated, with its errors and duplicate marker."""
    return inputs.flatten_silver(inputs.silver(spark, data_dir))


SILVER_ACCESS_SQL = f"{RECORD_LAYER_CTES} SELECT * FROM silver"


def bronze_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw fields of every readable bronze document. Count unreadable documents and store their ids."""
    parsed_df = with_raw_fields(inputs.documents(spark, data_dir))
    unreadable_table = inputs.create_warehouse(spark).unreadable
    dropped_count = unreadable_table.replace(parsed_df.filter("NOT readable"))
    logger.info(
        "Dropped %d unreadable documents; their ids are in %s",
        dropped_count,
        unreadable_table.path,
    )
    return parsed_df.filter("readable").select("bronce_id", *RAW_FIELDS)


BRONZE_PARSE_SQL = f"{DOCUMENT_LAYER_CTES} SELECT * FROM parsed"


def vehicle_type_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recognised vehicle type of each access, or its normalised text and an error."""
    normalized_df = silver.normalize_vehicle_types(inputs.records(spark, data_dir))
    return normalized_df.selectExpr("bronce_id", "tipo_vehiculo", "type_error AS error")


VEHICLE_TYPE_NORMALIZED_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, silver.tipo_vehiculo, type_error AS error FROM silver JOIN checked USING (bronce_id)"""


def plate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalised plate with its first validation error, if any."""
    return silver.validate_plates(inputs.records(spark, data_dir)).select(
        "bronce_id",
        normalize_plate("placa").alias("placa_norm"),
        F.isnull("plate_error").alias("placa_valida"),
        F.col("plate_error").alias("error"),
    )


PLATE_VALIDATION_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, placa_norm, plate_error IS NULL AS placa_valida, plate_error AS error FROM checked"""


def timestamp_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, date and hour of each access, with an error if the timestamp can't be parsed."""
    parsed_df = silver.parse_times(inputs.records(spark, data_dir))
    return parsed_df.selectExpr(
        "bronce_id", "ts", "fecha", "hora", "timestamp_error AS error"
    )


TIMESTAMP_PARSED_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, s.ts, s.fecha, s.hora, ts_error AS error FROM silver s JOIN checked USING (bronce_id)"""


def flags_and_integers_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five yes/no fields as booleans, and barrier and year as integers."""
    typed_df = silver.type_flags_and_integers(inputs.records(spark, data_dir))
    return typed_df.select("bronce_id", *FLAG_FIELDS, *INTEGER_FIELDS)


FLAGS_AND_INTEGERS_TYPED_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, engomado, bitacora, capacidad_sobrepasada, descanso_oficial, vacacional, barra_acceso, anio
FROM silver"""


def duplicates_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every access, flagged as a duplicate if another has the same plate and timestamp."""
    flagged_df = silver.mark_duplicates(
        silver.parse_times(inputs.records(spark, data_dir))
    )
    return flagged_df.select("bronce_id", "placa", "ts", "duplicate_marker")


DUPLICATES_MARKED_SQL = (
    f"{RECORD_LAYER_CTES} SELECT bronce_id, placa, ts, duplicate_marker FROM silver"
)


def enriched_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday and time band of every access."""
    enriched_df = silver.enrich(silver.parse_times(inputs.records(spark, data_dir)))
    return enriched_df.select(
        "bronce_id", "fecha", "hora", "dia_semana", "franja_horaria"
    )


ENRICHED_ACCESS_SQL = f"""{RECORD_LAYER_CTES}
SELECT bronce_id, fecha, hora, dayname(fecha) AS dia_semana, {band("hora")} AS franja_horaria FROM silver"""
