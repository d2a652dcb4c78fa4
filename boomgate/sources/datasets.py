"""Parquet datasets from upstream systems, stored in one directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from boomgate import schemas

DATASET_SCHEMAS = {
    # Ingested raw access records, one per row.
    "access_records": {**schemas.LINEAGE_SCHEMA, **schemas.RAW_SCHEMA},
    # The lines of delivered CSV files.
    "report_lines": {
        "source_file": "string",
        "line_no": "bigint",
        "delivered_at": "timestamp_ntz",
        "line_text": "string",
    },
    # A bronze table: one JSON document per access.
    "bronze_documents": schemas.BRONZE_SCHEMA,
    # Manual corrections from the office, each replacing one access record.
    "access_corrections": schemas.CORRECTION_SCHEMA,
    # Requests to delete bronze documents.
    "bronze_deletions": {
        "bronce_id": "bigint",
        "deleted_at": "timestamp_ntz",
        "motivo": "string",
    },
    # Task attempts of scheduled loads.
    "execution_log": {
        **schemas.TASK_ATTEMPT_SCHEMA,
        **dict.fromkeys(schemas.RECORD_COUNT_FIELDS, "int"),
    },
    # Known vehicle types and their categories.
    "vehicle_catalog": schemas.CATALOG_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the named dataset's declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.to_ddl(DATASET_SCHEMAS[name])).parquet(path)


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)
