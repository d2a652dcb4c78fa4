"""Delete individual bronze documents on request and withdraw entire source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.jobs.load import load_changes
from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.jobs.transform import apply_silver_changes
from boomgate.operators.skew import salted_join
from boomgate.storage.scratch import Scratch
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse

WITHDRAWN_FILES = TableSpec(
    "withdrawn_files",
    {"source_file": "string", "documents": "bigint"},
    key=("source_file",),
    created_at="withdrawn_at",
)


def delete_documents(warehouse: Warehouse, requests_df: DataFrame) -> StageResult:
    """Delete bronze documents by ``bronce_id``. Their silver rows are retained with a null id.

    Silver is updated first, so a failure never leaves a dangling reference. It gets one amendment per row,
    and only the bronze files containing a requested id are rewritten. Duplicate and unknown ids have no effect.
    """
    silver = warehouse.silver
    with Scratch(warehouse.spark) as scratch:
        ids_df = scratch.materialize(requests_df.select("bronce_id").distinct())
        with silver.journal.change() as transaction:
            orphaned_df = scratch.materialize(
                silver.located()
                .filter("bronce_id IS NOT NULL")
                .join(ids_df, "bronce_id")
            )
            warehouse.detached.append(orphaned_df.hint("rebalance"), change=transaction)
            unlinked_df = orphaned_df.withColumns(
                {"bronce_id": F.lit(None), "removed": F.lit(False)}
            )
            unlinked_count = silver.amend(unlinked_df, change=transaction)
        silver.tidy()
        warehouse.bronze.documents.remove(ids_df)
        return StageResult(
            SUCCESS, processed=ids_df.count(), details={"unlinked": unlinked_count}
        )


def withdraw_files(warehouse: Warehouse, files_df: DataFrame) -> StageResult:
    """Roll back the data loaded from each ``source_file`` in bronze, silver and gold.

    The duplicate marker is cleared on rows that become unique. The files are recorded in ``withdrawn_files`` and are
    not reloaded under the same name. Bronze is updated last, so rerunning completes an interrupted withdrawal.
    """
    bronze = warehouse.bronze
    silver = warehouse.silver
    bronze.documents.recover()
    silver.recover()
    with Scratch(warehouse.spark) as scratch:
        file_names_df = scratch.materialize(files_df.select("source_file").distinct())
        lineage_df = bronze.read().select("source_file", "bronce_id")
        withdrawn_df = salted_join(
            lineage_df,
            file_names_df,
            ["source_file"],
            "left_semi",
            spread_by="bronce_id",
        )
        documents_df = scratch.materialize(withdrawn_df)
        ids_df = documents_df.select("bronce_id")
        warehouse.table(WITHDRAWN_FILES).upsert(
            documents_df.groupBy("source_file").agg(F.count("*").alias("documents"))
        )
        if silver.exists():
            apply_silver_changes(
                warehouse,
                leaving=scratch.materialize(silver.located().join(ids_df, "bronce_id")),
            )
            load_changes(warehouse)
        warehouse.unreadable.remove(ids_df)
        bronze.remove_files(file_names_df)
        return StageResult(SUCCESS, processed=documents_df.count())
