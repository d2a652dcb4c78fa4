"""Corrections: records re-entered by the office, each replacing all raw fields of one access."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.operators.ordering import with_sequence_columns
from boomgate.operators.silver import clean
from boomgate.operators.skew import salted_join
from boomgate.schemas import RAW_FIELDS

# A correction supersedes another if it sorts after it by these columns.
PRECEDENCE = ("corrected_at", "correction_id")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each ``bronce_id``, regardless of arrival order."""
    latest = F.max_by(F.struct(*PRECEDENCE, *RAW_FIELDS), F.struct(*PRECEDENCE))
    latest_per_record = (
        corrections.filter("bronce_id IS NOT NULL")
        .groupBy("bronce_id")
        .agg(latest.alias("winner"))
    )
    return latest_per_record.select("bronce_id", "winner.*")


def with_null_correction_columns(accesses: DataFrame) -> DataFrame:
    """Add the ``correction_id`` and ``corrected_at`` lineage columns as typed nulls."""
    null_col = F.lit(None)
    return accesses.withColumns(
        {
            "correction_id": null_col.cast("bigint"),
            "corrected_at": null_col.cast("timestamp_ntz"),
        }
    )


def replace_matched_rows(target: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace the rows of ``target`` that match on ``bronce_id``. Unmatched replacements are ignored."""
    matched = replacements.join(target, "bronce_id", "left_semi").select(
        *target.columns
    )
    return target.join(replacements, "bronce_id", "left_anti").unionByName(matched)


def build_version_history(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: every version of each raw record, cleaned, with its validity interval.

    Version 1 is the record as loaded; its corrections follow in order of precedence.
    """
    matched_corrections = salted_join(
        corrections.dropDuplicates(["correction_id"]),
        records.select("bronce_id"),
        ["bronce_id"],
        "left_semi",
        spread_by="correction_id",
    )
    revisions = with_sequence_columns(
        matched_corrections, ["bronce_id"], PRECEDENCE
    ).selectExpr(
        "bronce_id",
        "CAST(position + 1 AS INT) AS version_no",
        "correction_id",
        "corrected_at AS valid_from",
        "following AS valid_to",
        *RAW_FIELDS,
    )
    first_correction_times = corrections.groupBy("bronce_id").agg(
        F.min("corrected_at").alias("valid_to")
    )
    originals = records.join(first_correction_times, "bronce_id", "left").selectExpr(
        "bronce_id",
        "1 AS version_no",
        "NULL AS correction_id",
        "raw_loaded_at AS valid_from",
        "valid_to",
        *RAW_FIELDS,
    )
    return clean(originals.unionByName(revisions)).withColumn(
        "is_current", F.isnull("valid_to")
    )
