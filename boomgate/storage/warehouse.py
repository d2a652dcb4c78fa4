"""Warehouse definition: the medallion layer tables, run log and catalog under one root directory."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from boomgate import schemas
from boomgate.operators import gold
from boomgate.operators.layers import Layers
from boomgate.sources.documents import parse_documents
from boomgate.storage.bookmark import Bookmark
from boomgate.storage.bronze import BronzeStore
from boomgate.storage.ledger import BatchLedger
from boomgate.storage.scratch import StageCheckpoints
from boomgate.storage.silver import SILVER_SPEC, SilverTable
from boomgate.storage.table import Partitioning, Table, TableSpec

YEAR_PARTITIONING = Partitioning("fecha_year", "year(fecha)")

_CALENDAR_FLAG_COLUMNS = {"descanso_oficial": "boolean", "vacacional": "boolean"}

HOURLY_ACCESS = TableSpec(
    "gold_hourly_access",
    {
        "fecha": "date",
        "hora": "int",
        "tipo_vehiculo": "string",
        "anio": "int",
        "total_accesos": "bigint",
        "capacidad_sobrepasada_count": "bigint",
        **_CALENDAR_FLAG_COLUMNS,
    },
    key=gold.HOURLY_KEY,
    partitioning=YEAR_PARTITIONING,
    created_at="calculated_at",
)
DAILY_OCCUPANCY = TableSpec(
    "gold_daily_occupancy",
    {
        "fecha": "date",
        "tipo_vehiculo": "string",
        "anio": "int",
        "total_accesos": "bigint",
        "capacidad_sobrepasada_events": "bigint",
        **_CALENDAR_FLAG_COLUMNS,
        "dia_semana": "string",
        "promedio_accesos_hora": "double",
        "pico_hora": "int",
        "pico_valor": "bigint",
        gold.BARRIER_COUNTS_COLUMN: "string",
    },
    key=gold.DAILY_KEY,
    partitioning=YEAR_PARTITIONING,
    created_at="calculated_at",
)
VEHICLE_SUMMARY = TableSpec(
    "gold_vehicle_summary",
    {
        "tipo_vehiculo": "string",
        "total_accesos": "bigint",
        "total_accesos_validos": "bigint",
        "total_accesos_invalidos": "bigint",
        "porcentaje_validez": "double",
        "primer_acceso": "date",
        "ultimo_acceso": "date",
        "dias_con_acceso": "bigint",
        **dict.fromkeys(gold.FLAG_COUNTS, "bigint"),
    },
    key=("tipo_vehiculo",),
    created_at="calculated_at",
)
TIME_BAND_PATTERNS = TableSpec(
    "gold_time_band_patterns",
    {
        "rango_horario": "string",
        "tipo_vehiculo": "string",
        "anio": "int",
        "total_accesos": "bigint",
        "promedio_accesos_dia": "double",
        "capacidad_sobrepasada_events": "bigint",
        **_CALENDAR_FLAG_COLUMNS,
    },
    key=gold.BAND_KEY,
    created_at="calculated_at",
)
FACT_ACCESS = TableSpec(
    "fact_access",
    {
        "bronce_id": "bigint",
        "vehiculo_id": "bigint",
        "fecha": "date",
        "hora": "int",
        "barra_acceso": "int",
        "capacidad_sobrepasada": "boolean",
    },
    partitioning=YEAR_PARTITIONING,
    group="star",
)
DIM_VEHICLE = TableSpec(
    "dim_vehicle",
    {
        "vehiculo_id": "bigint",
        **dict.fromkeys(("placa_norm", "tipo_habitual", "categoria_general"), "string"),
        **dict.fromkeys(("primer_acceso", "ultimo_acceso"), "timestamp_ntz"),
    },
    group="star",
)
DIM_DATE = TableSpec(
    "dim_date",
    {"fecha": "date", "dia_semana": "string", **_CALENDAR_FLAG_COLUMNS},
    group="star",
)
VALIDATION_SUMMARIES = TableSpec(
    "validation_summaries",
    {
        "run_no": "int",
        **dict.fromkeys(
            (
                "registros_nuevos",
                "total_registros",
                "registros_validos",
                "registros_invalidos",
            ),
            "bigint",
        ),
        "porcentaje_validez": "double",
        **dict.fromkeys(
            ("duplicados_detectados", "tipos_vehiculo_unicos", "placas_unicas"),
            "bigint",
        ),
        "rango_fechas": "string",
    },
    created_at="summarized_at",
)
RUN_LOG = TableSpec(
    "run_log",
    {
        **schemas.TASK_ATTEMPT_SCHEMA,
        **dict.fromkeys(schemas.RECORD_COUNT_FIELDS, "bigint"),
    },
)
VEHICLE_TYPE_CATALOG = TableSpec(
    "vehicle_types",
    schemas.CATALOG_SCHEMA,
    key=("tipo_vehiculo",),
    created_at="created_at",
)
UNREADABLE_DOCUMENTS = TableSpec(
    "unreadable_documents", schemas.LINEAGE_SCHEMA, key=("bronce_id",)
)
TRIAL_SILVER = replace(SILVER_SPEC, name="trial/silver_access")
TRIAL_UNREADABLE_DOCUMENTS = replace(
    UNREADABLE_DOCUMENTS, name="trial/unreadable_documents"
)
ACTIVE_CORRECTIONS = TableSpec(
    "corrections_in_force", schemas.CORRECTION_SCHEMA, key=("bronce_id",)
)
# Silver rows whose source documents were deleted, stored under their original ids. They cannot be rebuilt from bronze.
DETACHED_ACCESSES = TableSpec(
    "detached_accesses",
    {**schemas.CLEANED_SCHEMA, **schemas.CORRECTION_METADATA_SCHEMA},
    group=SILVER_SPEC.name,
)
PLATE_SKETCHES = TableSpec(
    "plate_sketches",
    {
        "month": "date",
        "tipo_vehiculo": "string",
        "total_accesos": "bigint",
        "plates": "binary",
    },
    key=("month", "tipo_vehiculo"),
)


class Warehouse:
    """Provides access to the tables under ``root``. The constructor performs no file I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = BronzeStore(spark, self.root)
        self.silver = SilverTable(spark, self.root)
        self.hourly = self.table(HOURLY_ACCESS)
        self.daily = self.table(DAILY_OCCUPANCY)
        self.summary = self.table(VEHICLE_SUMMARY)
        self.bands = self.table(TIME_BAND_PATTERNS)
        self.facts = self.table(FACT_ACCESS)
        self.vehicles = self.table(DIM_VEHICLE)
        self.dates = self.table(DIM_DATE)
        self.validation_summaries = self.table(VALIDATION_SUMMARIES)
        self.run_log = self.table(RUN_LOG)
        self.catalog = self.table(VEHICLE_TYPE_CATALOG)
        self.unreadable = self.table(UNREADABLE_DOCUMENTS)
        self.corrections = self.table(ACTIVE_CORRECTIONS)
        self.detached = self.table(DETACHED_ACCESSES)
        self.last_load_in_silver = Bookmark(
            spark, f"{self.root}/bookmarks/last_load_in_silver"
        )
        self.attempts = StageCheckpoints(spark)

    @property
    def gold(self) -> tuple[Table, ...]:
        return self.hourly, self.daily, self.summary, self.bands

    def table(self, spec: TableSpec) -> Table:
        """Return the table for any spec in this warehouse, including job-specific tables."""
        return Table(self.spark, self.root, spec)

    def ledger(
        self, spec: TableSpec, combine: Callable[[DataFrame], DataFrame]
    ) -> BatchLedger:
        return BatchLedger(self.spark, self.root, spec, combine)

    def read(self, name: str) -> DataFrame:
        """Read a table by attribute name, such as "silver". Pass "records" for the raw fields parsed from bronze."""
        if name == "records":
            return parse_documents(self.bronze.read_for_parsing())
        return (
            self.bronze.read() if name == "bronze" else getattr(self, name).contents()
        )

    def layers(self) -> Layers:
        """Return the stored silver and gold tables in the form the reports expect."""
        return Layers(
            self.silver.read(),
            *(table.contents().drop(gold.BARRIER_COUNTS_COLUMN) for table in self.gold),
        )
