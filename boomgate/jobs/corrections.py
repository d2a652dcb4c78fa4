"""Merge back-office corrections into silver and maintain the version history of access records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.jobs.transform import apply_silver_changes
from boomgate.operators.corrections import (
    PRECEDENCE,
    get_latest_corrections,
    build_version_history,
)
from boomgate.operators.silver import DUPLICATE_KEY, clean, parse_times
from boomgate.operators.skew import MAX_BROADCAST_KEYS, salted_join
from boomgate.schemas import CORRECTION_SCHEMA
from boomgate.session import run_concurrently
from boomgate.storage.scratch import Scratch
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse

UNMATCHED_CORRECTIONS = TableSpec(
    "unmatched_corrections", CORRECTION_SCHEMA, key=("correction_id",)
)
HISTORY = TableSpec(
    "silver_history",
    {
        "bronce_id": "bigint",
        "version_no": "int",
        "correction_id": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
        "ts": "timestamp_ntz",
        "placa": "string",
        "tipo_vehiculo": "string",
        "is_valid": "boolean",
    },
)


def _filter_correction_candidates(
    silver_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Return a superset of the silver rows that the corrections can affect, in one scan and without a shuffle.

    Affected rows are the corrected rows, rows matching their new plate and timestamp, and their former duplicates.
    Former duplicates are unknown until the corrected rows are found, so every row marked as a duplicate is included.
    """
    id_hash = F.xxhash64(F.col("bronce_id").cast("bigint"))
    key_hash = F.xxhash64(*DUPLICATE_KEY)
    hashes_df = F.broadcast(
        parse_times(corrections_df).select(F.explode(F.array(id_hash, key_hash)))
    )
    return silver_df.filter(
        id_hash.isin(hashes_df)
        | key_hash.isin(hashes_df)
        | F.isnotnull("duplicate_marker")
    )


def _materialize_and_count(df: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in a single pass."""
    observation = Observation()
    return (
        scratch.materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def merge_corrections(warehouse: Warehouse, corrections_df: DataFrame) -> StageResult:
    """Replace each corrected silver row with its latest correction and revalidate it.

    Rows that already reflect the same or a later correction are skipped, so duplicate and out-of-order corrections
    are safe. Unmatched corrections are quarantined. Duplicate detection is rerun only for the old and new
    (plate, timestamp) keys of changed rows. Use ``load_changes`` to propagate the changes to gold.
    """
    silver = warehouse.silver
    silver.recover()
    correction_count = corrections_df.count()
    with Scratch(warehouse.spark) as scratch:
        silver_df, candidates_df = silver.located(), None
        # Each correction has two keys. If there are too many to broadcast, join against unfiltered silver.
        if 2 * correction_count <= MAX_BROADCAST_KEYS:
            silver_df = candidates_df = scratch.materialize(
                _filter_correction_candidates(silver_df, corrections_df)
            )
        existing_df = silver_df.filter("bronce_id IS NOT NULL").select(
            "bronce_id", F.struct("*").alias("stored")
        )
        matched_df = scratch.materialize(
            get_latest_corrections(corrections_df).join(existing_df, "bronce_id")
        )
        matched_ids_df = matched_df.select("bronce_id")
        unmatched_df = salted_join(
            corrections_df,
            matched_ids_df,
            ["bronce_id"],
            "left_anti",
            spread_by="correction_id",
        )
        unmatched_df, unmatched_count = _materialize_and_count(
            unmatched_df.select(*CORRECTION_SCHEMA).distinct(), scratch
        )
        # Uncorrected rows have null precedence columns, which sort before any correction.
        newer_df = matched_df.filter(
            F.struct(*PRECEDENCE) > F.struct(*[f"stored.{name}" for name in PRECEDENCE])
        )
        replacements_df = (
            clean(newer_df)
            .withColumn("processed_at", F.col("stored.processed_at"))
            .drop("stored")
        )
        results = run_concurrently(
            warehouse.spark,
            {
                "replacements": lambda: _materialize_and_count(
                    replacements_df, scratch
                ),
                "remember": lambda: warehouse.corrections.upsert(
                    newer_df.drop("stored")
                ),
                "quarantine": lambda: warehouse.table(UNMATCHED_CORRECTIONS).upsert(
                    unmatched_df
                ),
            },
        )
        corrected_df, applied_count = results["replacements"]
        if applied_count:
            apply_silver_changes(
                warehouse,
                leaving=newer_df.select("stored.*"),
                entering=corrected_df,
                among=candidates_df,
            )
    return StageResult(
        SUCCESS,
        processed=correction_count,
        inserted=applied_count,
        failed=unmatched_count,
    )


def write_history(
    warehouse: Warehouse, records_df: DataFrame, corrections_df: DataFrame
) -> int:
    """Overwrite the history table with every version of each raw record and return the version count."""
    return warehouse.table(HISTORY).replace(
        build_version_history(records_df, corrections_df)
    )
