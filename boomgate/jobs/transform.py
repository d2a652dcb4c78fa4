"""Transform stage: load bronze documents into the silver table, as a full refresh or incrementally."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from boomgate.jobs.stages import NO_DATA, SUCCESS, StageResult
from boomgate.operators import corrections, gold
from boomgate.operators.constraints import violations
from boomgate.operators.silver import (
    DUPLICATE_KEY,
    clean,
    mark_duplicates,
    recompute_duplicate_markers,
    to_silver,
)
from boomgate.operators.skew import prefilter_by_keys, salted_join
from boomgate.reports.quality import validation_summary
from boomgate.schemas import CLEANED_SCHEMA, LINEAGE_SCHEMA
from boomgate.session import run_concurrently
from boomgate.sources.documents import with_raw_fields
from boomgate.storage.scratch import Scratch
from boomgate.storage.silver import ROW_LOCATION_KEY
from boomgate.storage.table import UPDATED_AT
from boomgate.storage.warehouse import (
    TRIAL_SILVER,
    TRIAL_UNREADABLE_DOCUMENTS,
    Warehouse,
)


def clean_documents(documents_df: DataFrame) -> DataFrame:
    """Parse and clean bronze rows. Unreadable rows are kept with ``readable`` false so they can be quarantined."""
    return clean(with_raw_fields(documents_df)).select(
        *(CLEANED_SCHEMA | LINEAGE_SCHEMA), "readable"
    )


def _stage(
    documents_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the cleaned documents to avoid expensive reparsing, collecting row counts in the same pass."""
    observation = Observation()
    observed_df = clean_documents(documents_df).observe(
        observation,
        F.count("*").alias("processed"),
        F.count_if(~F.col("readable")).alias("dropped"),
        F.count_if(F.col("readable") & (violations() != "")).alias("failed"),
    )
    return scratch.materialize(observed_df), observation.get


def _build_stage_result(
    counts: dict[str, int], inserted: int, summary: dict
) -> StageResult:
    details = {**summary, "documentos_descartados": counts["dropped"]}
    return StageResult(
        SUCCESS, counts["processed"], inserted, counts["failed"], details=details
    )


def _record_summary(warehouse: Warehouse, inserted: int) -> dict:
    """Compute the validation summary for the whole silver table and append it to the summary history."""
    history = warehouse.validation_summaries
    history.recover()
    run_no = history.read().count() + 1 if history.exists() else 1
    summary = validation_summary(warehouse.silver.read()).first().asDict()
    history.append_row({"run_no": run_no, "registros_nuevos": inserted, **summary})
    return summary


def _restore_prior_changes(warehouse: Warehouse, cleaned_df: DataFrame) -> DataFrame:
    """Restore data that isn't in bronze: merged corrections and rows whose source documents were deleted."""
    accesses_df = corrections.with_null_correction_columns(cleaned_df)
    warehouse.corrections.recover()
    if warehouse.corrections.exists():
        accesses_df = corrections.replace_matched_rows(
            accesses_df, clean(warehouse.corrections.read())
        )
    warehouse.detached.recover()
    if warehouse.detached.exists():
        detached_df = warehouse.detached.read()
        linked_df = accesses_df.join(detached_df, "bronce_id", "left_anti")
        accesses_df = linked_df.unionByName(
            detached_df.drop("bronce_id"), allowMissingColumns=True
        )
    return accesses_df


def transform(
    warehouse: Warehouse,
    documents_df: DataFrame | None = None,
    *,
    limit: int | None = None,
) -> StageResult:
    """Clean ``documents_df`` (the warehouse's bronze table by default) and overwrite silver with the result.

    Earlier corrections and deletions are preserved. Unreadable documents are quarantined in a separate table.
    ``failed`` counts documents that violate a column constraint; these are still written.
    Setting ``limit`` starts a trial run, which processes that many documents in id order and writes to trial tables.
    """
    is_trial, last_load_id = limit is not None, None
    with warehouse.attempts.scratch() as scratch:
        if documents_df is None:
            last_load_id = scratch.once("find last load", warehouse.bronze.last_load)
            documents_df = scratch.once(
                "list bronze", warehouse.bronze.read_for_parsing
            )
        if scratch.once("look for documents", documents_df.isEmpty):
            if not is_trial:
                _record_summary(warehouse, 0)
            return StageResult(NO_DATA, processed=0)
        silver, quarantine = warehouse.silver, warehouse.unreadable
        if is_trial:
            documents_df = documents_df.orderBy("bronce_id").limit(limit)
            silver, quarantine = warehouse.table(TRIAL_SILVER), warehouse.table(
                TRIAL_UNREADABLE_DOCUMENTS
            )
        else:
            warehouse.last_load_in_silver.set(None)

        staged_df, counts = scratch.once(
            "clean all documents", lambda: _stage(documents_df, scratch)
        )
        accesses_df = _restore_prior_changes(
            warehouse, staged_df.filter("readable").select(*CLEANED_SCHEMA)
        )
        writes = {
            "stored": lambda: silver.replace(
                mark_duplicates(accesses_df, by_time=True), arranged=True
            ),
            "dropped": lambda: scratch.once(
                "set aside",
                lambda: quarantine.replace(staged_df.filter("NOT readable")),
            ),
        }
        inserted = run_concurrently(warehouse.spark, writes)["stored"]
    if is_trial:
        return _build_stage_result(
            counts, inserted, validation_summary(silver.read()).first().asDict()
        )
    warehouse.last_load_in_silver.set(last_load_id)
    return _build_stage_result(counts, inserted, _record_summary(warehouse, inserted))


def transform_new_loads(warehouse: Warehouse) -> StageResult:
    """Append bronze loads newer than silver's watermark. Fall back to a full refresh if there is no watermark."""
    watermark = warehouse.last_load_in_silver.get()
    if watermark is None:
        return transform(warehouse)
    last_load_id = warehouse.bronze.last_load()
    counts = dict.fromkeys(("processed", "dropped", "failed"), 0)
    inserted = 0
    if watermark < last_load_id:
        counts, inserted = add_documents(
            warehouse,
            warehouse.bronze.read_for_parsing(range(watermark + 1, last_load_id + 1)),
        )
        warehouse.last_load_in_silver.set(last_load_id)
    return _build_stage_result(counts, inserted, _record_summary(warehouse, inserted))


def add_documents(
    warehouse: Warehouse, documents_df: DataFrame
) -> tuple[dict[str, int], int]:
    """Append documents to silver and quarantine unreadable ones. Return the document counts and inserted row count."""
    with warehouse.attempts.scratch() as scratch:
        staged_df, counts = scratch.once(
            "clean new documents", lambda: _stage(documents_df, scratch)
        )
        if counts["dropped"]:
            warehouse.unreadable.recover()
            unreadable_df = staged_df.filter("NOT readable").join(
                warehouse.unreadable.read(), "bronce_id", "left_anti"
            )
            warehouse.unreadable.append(unreadable_df.hint("rebalance"))
            warehouse.unreadable.pack()
        return counts, append_to_silver(warehouse, staged_df.filter("readable"))


def overwrite_silver(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Overwrite silver from raw records that are already parsed into columns. Return the row count."""
    warehouse.last_load_in_silver.set(None)
    return warehouse.silver.replace(
        corrections.with_null_correction_columns(to_silver(raw_df, by_time=True)),
        arranged=True,
    )


def append_to_silver(warehouse: Warehouse, cleaned_df: DataFrame) -> int:
    """Append cleaned accesses whose ids are not yet in silver, and mark the existing rows that they duplicate.

    Return the number of rows inserted.
    """
    silver = warehouse.silver
    silver.create()
    existing_ids_df = silver.ids_between(
        *cleaned_df.agg(F.min("bronce_id"), F.max("bronce_id")).first()
    )
    new_df = cleaned_df.select(*CLEANED_SCHEMA).join(
        existing_ids_df, "bronce_id", "left_anti"
    )
    with Scratch(warehouse.spark) as scratch:
        return apply_silver_changes(
            warehouse,
            entering=corrections.with_null_correction_columns(
                scratch.materialize(new_df)
            ),
        )


def apply_silver_changes(
    warehouse: Warehouse,
    *,
    leaving: DataFrame | None = None,
    entering: DataFrame | None = None,
    among: DataFrame | None = None,
) -> int:
    """Atomically delete ``leaving`` from silver and insert ``entering``. Return the number of rows inserted.

    ``leaving`` holds rows from ``silver.located`` and ``entering`` holds cleaned rows. Both should be materialized,
    as they are scanned several times. Duplicate markers are recomputed only for their plates and timestamps.
    This writes the inserted rows, an amendment for each deleted row or changed marker, and count deltas for gold.
    No existing file is rewritten, regardless of how many monthly partitions are affected. Duplicates are looked up
    in those partitions, or in ``among`` if given: rows from ``silver.located`` that must include every duplicate.
    """
    silver = warehouse.silver
    empty_df = silver.located([])
    leaving, entering = (empty_df if df is None else df for df in (leaving, entering))
    keys_df = leaving.select(*DUPLICATE_KEY).union(entering.select(*DUPLICATE_KEY))
    if among is None:
        if not (partitions := silver.partitions_of(keys_df)):
            return 0
        among = silver.located(partitions)
    id_cols = [*ROW_LOCATION_KEY, "bronce_id", UPDATED_AT]
    candidates_df = prefilter_by_keys(among, keys_df).join(
        leaving.select(*ROW_LOCATION_KEY), ROW_LOCATION_KEY, "left_anti"
    )
    with Scratch(warehouse.spark) as scratch, silver.journal.change() as txn:
        groups_df = scratch.materialize(
            recompute_duplicate_markers(candidates_df, entering, id_cols)
        )
        updates_df = groups_df.filter("outdated IS NOT NULL").selectExpr(
            "outdated.*", "duplicate_marker", "false AS removed"
        )
        amendments_df = updates_df.union(
            leaving.select(*id_cols, "duplicate_marker", F.lit(True))
        )
        markers_df = groups_df.filter("duplicate_marker IS NOT NULL").drop("outdated")
        marked_df = salted_join(
            entering.drop("duplicate_marker"),
            markers_df,
            DUPLICATE_KEY,
            "left",
            spread_by="bronce_id",
        )
        deltas_df = (
            gold.aggregate_access_counts(entering)
            .union(gold.aggregate_access_counts(leaving, sign=-1))
            .hint("rebalance")
        )
        writes = {
            "rows": lambda: silver.append(marked_df, change=txn),
            "amendments": lambda: silver.amend(amendments_df, change=txn),
            "tallies": lambda: silver.uncounted.append(deltas_df, change=txn),
        }
        inserted = run_concurrently(warehouse.spark, writes)["rows"]
    silver.tidy()
    return inserted
