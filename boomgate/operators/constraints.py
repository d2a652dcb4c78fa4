"""Checks for table constraints that Parquet can't enforce. Violations are reported rather than raised."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum lengths of silver values, in code points.
MAX_TYPE_LENGTH = 50
MAX_STORED_PLATE_LENGTH = 20
MAX_PHOTO_LENGTH = 255

# Maps each rule name to its violation predicate over a silver row. Nulls violate only the not-null rules.
COLUMN_RULES = {
    "fecha_null": "fecha IS NULL",
    "hora_null": "hora IS NULL",
    "ts_null": "ts IS NULL",
    "placa_null": "placa IS NULL",
    "anio_null": "anio IS NULL",
    "tipo_length": f"length(tipo_vehiculo) > {MAX_TYPE_LENGTH}",
    "placa_length": f"length(placa) > {MAX_STORED_PLATE_LENGTH}",
    "foto_length": f"length(foto) > {MAX_PHOTO_LENGTH}",
}
DOMAIN_RULES = {
    "hora_range": "hora NOT BETWEEN 0 AND 23",
    "barra_domain": "barra_acceso NOT IN (1, 2)",
}


def violations() -> Column:
    """Return the comma-separated names of the column rules a silver row violates, or an empty string if none."""
    return F.concat_ws(
        ",",
        *[F.when(F.expr(predicate), name) for name, predicate in COLUMN_RULES.items()],
    )


def find_duplicate_keys(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys of a gold table, with the years that distinguish their rows."""
    years = F.sort_array(F.collect_set("anio")).cast("array<string>")
    return (
        facts.groupBy(*key)
        .agg(
            F.count("*").alias("filas"),
            F.array_join(years, ",").alias("anios"),
            F.sum("total_accesos").alias("total_accesos"),
        )
        .filter("filas > 1")
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return each ``bronce_id`` that has no parent row, with the number of child rows that reference it."""
    reference_counts = (
        child_df.filter("bronce_id IS NOT NULL")
        .groupBy("bronce_id")
        .agg(F.count("*").alias("filas"))
    )
    return reference_counts.join(parent_df, "bronce_id", "left_anti")
