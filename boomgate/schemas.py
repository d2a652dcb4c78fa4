"""Schemas for access records in each layer."""

from collections.abc import Mapping

# The twelve fields of a raw record, in CSV column order.
RAW_FIELDS = (
    "fecha",
    "hora",
    "tipo_vehiculo",
    "placa",
    "barra_acceso",
    "engomado",
    "bitacora",
    "foto",
    "capacidad_sobrepasada",
    "descanso_oficial",
    "vacacional",
    "anio",
)
FLAG_FIELDS = (
    "engomado",
    "bitacora",
    "capacidad_sobrepasada",
    "descanso_oficial",
    "vacacional",
)
INTEGER_FIELDS = ("barra_acceso", "anio")

# CSV headers and JSON keys name the year field "año"; column names are ASCII to avoid quoting in SQL.
SOURCE_NAMES = {field: "año" if field == "anio" else field for field in RAW_FIELDS}

RAW_SCHEMA = dict.fromkeys(RAW_FIELDS, "string")
LINEAGE_SCHEMA = {
    "bronce_id": "bigint",
    "raw_loaded_at": "timestamp_ntz",
    "source_file": "string",
}
BRONZE_SCHEMA = {
    **LINEAGE_SCHEMA,
    "anio": "int",
    "fecha": "date",
    "raw_record": "string",
}
CLEANED_SCHEMA = {
    "bronce_id": "bigint",
    "fecha": "date",
    "hora": "int",
    "ts": "timestamp_ntz",
    "tipo_vehiculo": "string",
    "placa": "string",
    "barra_acceso": "int",
    "engomado": "boolean",
    "bitacora": "boolean",
    "foto": "string",
    "capacidad_sobrepasada": "boolean",
    "descanso_oficial": "boolean",
    "vacacional": "boolean",
    "anio": "int",
    "is_valid": "boolean",
    "validation_errors": "array<string>",
}
SILVER_SCHEMA = {**CLEANED_SCHEMA, "duplicate_marker": "string"}
CORRECTION_METADATA_SCHEMA = {
    "correction_id": "bigint",
    "corrected_at": "timestamp_ntz",
}
CORRECTION_SCHEMA = {
    "correction_id": "bigint",
    "bronce_id": "bigint",
    "corrected_at": "timestamp_ntz",
    **RAW_SCHEMA,
}
CATALOG_SCHEMA = {
    "tipo_vehiculo": "string",
    "tipo_id": "bigint",
    "descripcion": "string",
    "categoria_general": "string",
    "es_activo": "boolean",
}
# Default for vehicle types that are missing from the catalog or have no category.
NO_CATEGORY = "Sin categoría"
TASK_ATTEMPT_SCHEMA = {
    "log_id": "bigint",
    "dag_id": "string",
    "task_id": "string",
    "execution_date": "timestamp_ntz",
    "task_start_time": "timestamp_ntz",
    "task_end_time": "timestamp_ntz",
    "task_duration_seconds": "decimal(10,2)",
    "status": "string",
    "error_message": "string",
}
RECORD_COUNT_FIELDS = ("records_processed", "records_inserted", "records_failed")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
