"""Initialize a warehouse and maintain its vehicle catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.operators import merge
from boomgate.operators.constraints import MAX_TYPE_LENGTH
from boomgate.session import run_concurrently
from boomgate.storage.sql import create_analyst_views
from boomgate.storage.warehouse import Warehouse

# Default catalog seed rows, as (type, description, general category).
STANDARD_CATALOG = (
    ("sedan", "Automóvil tipo sedán", "Ligero"),
    ("moto", "Motocicleta", "Motocicleta"),
    ("camioneta", "Camioneta pickup", "Ligero"),
    ("carga", "Vehículo de carga", "Pesado"),
    ("suv", "Sport Utility Vehicle", "Ligero"),
    ("minibus", "Minibús", "Pesado"),
    ("otro", "Otro tipo de vehículo", "Otro"),
)


def standard_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        STANDARD_CATALOG,
        "tipo_vehiculo string, descripcion string, categoria_general string",
    )


def initialize(warehouse: Warehouse, seed_df: DataFrame | None = None) -> int:
    """Create missing tables, define the views and seed the catalog. Return the number of types added.

    Existing rows are not modified, so this is safe to run before every load.
    """
    tables = (
        warehouse.bronze.documents,
        warehouse.silver,
        *warehouse.gold,
        warehouse.run_log,
        warehouse.catalog,
    )
    run_concurrently(
        warehouse.spark, {table.spec.name: table.create for table in tables}
    )
    create_analyst_views(warehouse)
    return add_to_catalog(
        warehouse, standard_catalog(warehouse.spark) if seed_df is None else seed_df
    )


def add_to_catalog(warehouse: Warehouse, candidates_df: DataFrame) -> int:
    """Insert vehicle types missing from the catalog with new surrogate keys. Return the number inserted.

    Only the ``tipo_vehiculo`` column is required. ``es_activo`` defaults to true.
    """
    catalog_df = warehouse.catalog.read()
    max_id = catalog_df.agg(F.zeroifnull(F.max("tipo_id"))).first()[0]
    missing_columns = {"descripcion", "categoria_general", "es_activo"} - set(
        candidates_df.columns
    )
    new_types_df = merge.absent(
        candidates_df.withColumns(dict.fromkeys(missing_columns, F.lit(None))),
        catalog_df,
        warehouse.catalog.spec.key,
    )
    defaults = {
        "tipo_id": F.monotonically_increasing_id() + max_id + 1,
        "es_activo": F.coalesce("es_activo", F.lit(True)),
    }
    return warehouse.catalog.append(new_types_df.withColumns(defaults))


def add_observed_types_to_catalog(warehouse: Warehouse, silver_df: DataFrame) -> int:
    """Add new vehicle types from ``silver_df`` to the catalog, recognized or not, if within ``MAX_TYPE_LENGTH``."""
    return add_to_catalog(
        warehouse,
        silver_df.select("tipo_vehiculo").filter(
            F.length("tipo_vehiculo") <= MAX_TYPE_LENGTH
        ),
    )
