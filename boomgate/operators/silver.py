"""Transform raw text fields into silver: typed, validated access records with duplicates flagged.

No rows are dropped. Invalid and duplicate records are flagged and retained for the data quality reports.
Columns other than the raw fields pass through every step unchanged.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.functions import cleaning
from boomgate.functions.calendar import time_band, weekday_name
from boomgate.functions.text import null_if_empty
from boomgate.operators.skew import flag_duplicate_keys
from boomgate.schemas import FLAG_FIELDS, INTEGER_FIELDS

DUPLICATE_MARKER = "DUPLICADO"
# The timestamp comes first because it is more selective, which makes sorting much faster.
DUPLICATE_KEY = ("ts", "placa")
ERROR_SEPARATOR = " | "

# Error columns, in the order they appear in validation_errors.
_ERROR_COLUMNS = ("timestamp_error", "type_error", "plate_error")

# Derived columns, as projections applied in order. Names with a leading underscore are temporary.
Projections = list[dict[str, Column]]


def _time_rules() -> Projections:
    date, time = F.col("fecha"), F.col("hora")
    # Fast path: nearly all dates and hours parse as is, and need no trimming or revalidation.
    is_well_formed = F.isnotnull("_date") & F.isnotnull("_hour")
    return [
        {"_date": cleaning.parse_date(date), "_hour": cleaning.parse_hour(time)},
        {
            "ts": F.when(
                is_well_formed, cleaning.combine_date_time(date, time)
            ).otherwise(cleaning.parse_timestamp(date, time))
        },
        {
            "timestamp_error": F.when(
                ~is_well_formed, cleaning.timestamp_error(date, time, F.col("ts"))
            ),
            "fecha": F.col("_date"),
            "hora": F.col("_hour"),
        },
    ]


def _type_rules() -> Projections:
    raw_type = F.col("tipo_vehiculo")
    normalized_type = F.col("_folded")
    matched_type = F.col("_recognised")
    return [
        {"_folded": cleaning.normalize_vehicle_text(raw_type)},
        {"_recognised": cleaning.match_vehicle_type(normalized_type)},
        {
            "type_error": cleaning.vehicle_type_error(
                raw_type, normalized_type, matched_type
            ),
            "tipo_vehiculo": F.coalesce(matched_type, null_if_empty(normalized_type)),
        },
    ]


def _plate_rules() -> Projections:
    return [{"plate_error": cleaning.plate_error(F.col("placa"))}]


def _flag_and_integer_rules() -> Projections:
    flags = {name: cleaning.parse_flag(F.col(name)) for name in FLAG_FIELDS}
    return [
        flags | {name: cleaning.parse_integer(F.col(name)) for name in INTEGER_FIELDS}
    ]


@lru_cache(maxsize=4)
def _get_cached_projections(
    rules: Callable[[], Projections], _application: SparkContext
) -> Projections:
    """Build the projections once per Spark application, since doing so takes over a thousand JVM calls."""
    return rules()


def _apply(records: DataFrame, rules: Callable[[], Projections]) -> DataFrame:
    projections = _get_cached_projections(rules, records.sparkSession.sparkContext)
    for columns in projections:
        records = records.withColumns(columns)
    return records.drop(
        *[name for columns in projections for name in columns if name.startswith("_")]
    )


def parse_times(records: DataFrame) -> DataFrame:
    """Add ``ts`` and ``timestamp_error``, and parse ``fecha`` as a date and ``hora`` as an hour of day.

    ``fecha`` and ``hora`` are parsed independently and, unlike ``ts``, don't tolerate surrounding whitespace.
    """
    return _apply(records, _time_rules)


def normalize_vehicle_types(records: DataFrame) -> DataFrame:
    """Map ``tipo_vehiculo`` to a recognised type, or keep its normalised text and set ``type_error``."""
    return _apply(records, _type_rules)


def validate_plates(records: DataFrame) -> DataFrame:
    """Add ``plate_error``, leaving the plate column unchanged."""
    return _apply(records, _plate_rules)


def type_flags_and_integers(records: DataFrame) -> DataFrame:
    """Parse the yes/no fields as booleans, and barrier and year as integers. None of these affects validity."""
    return _apply(records, _flag_and_integer_rules)


def clean(records: DataFrame) -> DataFrame:
    """Apply all row-level rules and add ``is_valid`` and ``validation_errors``. No shuffle; supports streaming."""
    error_cols_sql = ", ".join(_ERROR_COLUMNS)
    validated_df = validate_plates(normalize_vehicle_types(parse_times(records)))
    # Predicate pushdown would inline the rules into any later filter on these three columns, evaluating them twice.
    # The generator prevents this: Spark can't push a filter below the generator that produces its columns.
    flagged_df = validated_df.selectExpr(
        "* EXCEPT (fecha, hora)",
        f"inline(array(struct(fecha, hora, coalesce({error_cols_sql}) IS NULL AS is_valid)))",
    )
    error_array = F.expr(
        f"IF(is_valid, NULL, array_except(array({error_cols_sql}), array(NULL)))"
    )
    return type_flags_and_integers(
        flagged_df.withColumn("validation_errors", error_array).drop(*_ERROR_COLUMNS)
    )


def mark_duplicates(
    accesses_df: DataFrame, *, keys_from: DataFrame | None = None, by_time: bool = False
) -> DataFrame:
    """Set ``duplicate_marker`` on every access that shares its exact plate and timestamp with another.

    With ``by_time``, the same shuffle also range-partitions the rows by date to match the silver table layout.
    """
    date_col = F.to_date("ts") if by_time else None
    flagged_df = flag_duplicate_keys(
        accesses_df,
        DUPLICATE_KEY,
        spread_by="bronce_id",
        keys_from=keys_from,
        along=date_col,
    )
    return flagged_df.withColumn(
        "duplicate_marker", F.when(F.col("repeated"), DUPLICATE_MARKER)
    ).drop("repeated")


def recompute_duplicate_markers(
    retained_df: DataFrame, incoming_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the ``duplicate_marker`` per plate and timestamp after adding ``incoming_df`` to the retained silver rows.

    At most one retained row per key can be stale: an unmarked row that gains a duplicate, or a marked row that becomes unique.
    ``outdated`` holds that row's ``id_cols``. Unmarked keys with no stale row are omitted.
    """
    existing_df = retained_df.select(
        *DUPLICATE_KEY,
        F.struct("duplicate_marker", F.struct(*id_cols).alias("row")).alias("stored"),
    )
    grouped = existing_df.unionByName(
        incoming_df.select(*DUPLICATE_KEY), allowMissingColumns=True
    ).groupBy(*DUPLICATE_KEY)
    markers_df = grouped.agg(
        F.when(F.count("*") > 1, DUPLICATE_MARKER).alias("duplicate_marker"),
        F.min("stored").alias("stored"),
    )
    outdated_expr = (
        "IF(stored.duplicate_marker <=> duplicate_marker, NULL, stored.row) AS outdated"
    )
    return markers_df.selectExpr(
        *DUPLICATE_KEY, "duplicate_marker", outdated_expr
    ).filter("duplicate_marker IS NOT NULL OR outdated IS NOT NULL")


def to_silver(records: DataFrame, *, by_time: bool = False) -> DataFrame:
    """Apply ``clean`` and ``mark_duplicates``, evaluating the full rule set only once per record."""
    return mark_duplicates(
        clean(records), keys_from=parse_times(records), by_time=by_time
    )


def enrich(accesses_df: DataFrame) -> DataFrame:
    """Add the weekday name and the time band."""
    return accesses_df.withColumns(
        {
            "dia_semana": weekday_name("fecha"),
            "franja_horaria": time_band(F.col("hora")),
        }
    )


def format_validation_errors(accesses_df: DataFrame) -> DataFrame:
    """Join the ``validation_errors`` array into a single string for reports and flat exports."""
    return accesses_df.withColumn(
        "validation_errors", F.array_join("validation_errors", ERROR_SEPARATOR)
    )
