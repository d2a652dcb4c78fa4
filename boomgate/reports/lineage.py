"""Data lineage and reconciliation reports: row counts per layer, load and source file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import zero_if_null, percent
from boomgate.operators.frames import union_with_label, single_partition_sum
from boomgate.operators.layers import Layers
from boomgate.operators.silver import parse_times
from boomgate.operators.skew import with_group_aggregates
from boomgate.schemas import SOURCE_NAMES
from boomgate.sources.documents import with_parsed_document
from boomgate.storage.scratch import materialize

# Load delay buckets (label -> inclusive upper bound in hours), followed by the two open-ended bucket labels.
DELAY_BUCKET_HOURS = {
    "Hasta 1 día": 24,
    "Hasta 2 días": 48,
    "Hasta 7 días": 7 * 24,
    "Hasta 30 días": 30 * 24,
}
LOADED_EARLY = "Antes del acceso"
LOADED_VERY_LATE = "Más de 30 días"

_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def layer_counts(
    bronze: DataFrame,
    silver: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """Return the row count and date range of each layer as a post-load sanity check."""

    def summarize_layer(
        layer: DataFrame, start_column: str = "fecha", end_column: str = "fecha"
    ) -> DataFrame:
        return layer.agg(
            F.count("*").alias("total_registros"),
            F.min(start_column).alias("fecha_minima"),
            F.max(end_column).alias("fecha_maxima"),
        )

    return union_with_label(
        "capa",
        {
            "BRONCE - Datos Raw": summarize_layer(bronze),
            "PLATA - Datos Limpios": summarize_layer(silver),
            "ORO - Accesos por Hora": summarize_layer(hourly),
            "ORO - Ocupación Diaria": summarize_layer(daily),
            "ORO - Resumen Tipo Vehículo": summarize_layer(
                summary, "primer_acceso", "ultimo_acceso"
            ),
        },
    )


def compute_gold_totals(layers: Layers) -> DataFrame:
    """Compute row, access and over-capacity event totals for each gold table."""

    def compute_totals(
        table: DataFrame, events_column: str = "capacidad_sobrepasada_events"
    ) -> DataFrame:
        return table.agg(
            F.count("*").alias("filas"),
            zero_if_null(F.sum("total_accesos")).alias("total_accesos"),
            zero_if_null(F.sum(events_column)).alias("eventos_criticos"),
        )

    return union_with_label(
        "tabla",
        {
            "gold_hourly_access": compute_totals(
                layers.hourly, "capacidad_sobrepasada_count"
            ),
            "gold_daily_occupancy": compute_totals(layers.daily),
            "gold_vehicle_summary": compute_totals(layers.summary),
            "gold_time_band_patterns": compute_totals(layers.bands),
        },
    )


def compute_table_totals(bronze: DataFrame, layers: Layers) -> DataFrame:
    """Compute row and access counts for every layer table, used as control totals to compare two runs."""
    silver_exprs = [
        "count(*) AS filas",
        "count_if(is_valid) AS total_accesos",
        "count(duplicate_marker) AS duplicados",
    ]
    bronze_silver_totals = union_with_label(
        "tabla",
        {
            "bronze": bronze.selectExpr(silver_exprs[0]),
            "silver": layers.silver.selectExpr(*silver_exprs),
        },
    )
    return bronze_silver_totals.unionByName(
        compute_gold_totals(layers).drop("eventos_criticos"), allowMissingColumns=True
    )


def loads_by_date(bronze: DataFrame) -> DataFrame:
    """Count files and rows per load date, with a running total of bronze rows."""
    per_date = bronze.groupBy(F.to_date("raw_loaded_at").alias("fecha_carga")).agg(
        F.count_distinct("source_file").alias("archivos"),
        F.count("*").alias("registros"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return per_date.withColumn(
        "acumulado", F.sum("registros").over(Window.orderBy("fecha_carga"))
    )


def by_source_file(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count dropped, valid, invalid and duplicate documents per source file."""
    lineage = bronze.select("bronce_id", "source_file", "raw_loaded_at").join(
        silver.select("bronce_id", "is_valid", "duplicate_marker", "ts"),
        "bronce_id",
        "left",
    )
    return lineage.groupBy("source_file").agg(
        F.count("*").alias("documentos"),
        F.count_if(F.isnull("is_valid")).alias("descartados"),
        F.count_if("is_valid").alias("validos"),
        F.count_if(~F.col("is_valid")).alias("invalidos"),
        F.count("duplicate_marker").alias("duplicados"),
        F.min("raw_loaded_at").alias("primera_carga"),
        F.min("ts").alias("primer_acceso"),
        F.max("ts").alias("ultimo_acceso"),
    )


def load_delays(records: DataFrame) -> DataFrame:
    """Bucket records by delay from event time to load time to show what a lateness threshold would drop.

    Raw records without a parseable timestamp are excluded. Each delay bucket includes its upper bound.
    """
    timestamped = parse_times(records).filter("ts IS NOT NULL")
    upper_bound_checks = [
        F.expr(f"raw_loaded_at <= ts + INTERVAL {hours} HOURS")
        for hours in DELAY_BUCKET_HOURS.values()
    ]
    bucket_conditions = [F.expr("raw_loaded_at < ts"), *upper_bound_checks, F.lit(True)]
    labels = F.lit([LOADED_EARLY, *DELAY_BUCKET_HOURS, LOADED_VERY_LATE])
    return (
        timestamped.groupBy(
            F.coalesce(
                *[
                    F.when(condition, index)
                    for index, condition in enumerate(bucket_conditions)
                ]
            ).alias("orden")
        )
        .agg(F.count("*").alias("registros"))
        .select("orden", F.get(labels, "orden").alias("retraso"), "registros")
        .withColumn(
            "porcentaje", percent("registros", single_partition_sum("registros"))
        )
        .orderBy("orden")
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's data lines under another name, double-counting its accesses.

    Files are fingerprinted by their data line count and two sums of line hashes. The sums are
    order-independent, so a file's lines never need to be collected into a single partition.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "line_text").cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    fingerprints = materialize(
        lines.filter("line_no > 1")
        .groupBy("source_file")
        .agg(
            F.count("*").alias("lineas"),
            F.min("delivered_at").alias("entregado"),
            F.array(*hash_sums).alias("content"),
        )
    )
    original_file_agg = {
        "original": F.min(F.struct("entregado", "source_file"))["source_file"]
    }
    return (
        with_group_aggregates(
            fingerprints,
            ["lineas", "content"],
            original_file_agg,
            spread_by="source_file",
        )
        .filter("source_file <> original")
        .select("source_file", "original", "lineas", "entregado")
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """List each top-level key and JSON type in the parseable documents, with its first and last load time."""
    # "1" and 1 are identical when parsed as strings, so prefix string literals with an apostrophe to distinguish them.
    tagged_json = F.regexp_replace("raw_record", _JSON_STRING, "\"'$1")
    entries = (
        with_parsed_document(
            bronze.withColumn("raw_record", tagged_json), "map<string,string>"
        )
        .withColumn("keys", F.map_keys("document"))
        .withColumn(
            "repeating",
            F.expr("IF(size(array_distinct(keys)) < size(keys), keys, NULL)"),
        )
        .select("raw_loaded_at", "repeating", F.posexplode("document"))
        # Keep only the last value for duplicate keys.
        .filter(
            "repeating IS NULL OR NOT array_contains(slice(repeating, pos + 2, size(repeating)), key)"
        )
    )
    value = F.col("value")
    json_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("'"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )
    return (
        entries.groupBy(
            F.expr("substr(key, 2)").alias("campo"), json_type.alias("tipo_json")
        )
        .agg(
            F.count("*").alias("documentos"),
            F.min("raw_loaded_at").alias("primera_carga"),
            F.max("raw_loaded_at").alias("ultima_carga"),
        )
        .withColumn("esperado", F.col("campo").isin(*SOURCE_NAMES.values()))
    )
