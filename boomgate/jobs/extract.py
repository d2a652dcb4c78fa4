"""Extract stage: ingest delivered CSV files into bronze."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.sources import deliveries
from boomgate.storage.files import escape_glob
from boomgate.storage.scratch import Scratch
from boomgate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maximum number of files per load. A larger backlog is processed in successive batches.
FILES_PER_LOAD = 10_000
# Maximum number of ignored files listed in the stage result. All are still counted and logged.
MAX_LISTED_IGNORED_FILES = 100


def extract(
    warehouse: Warehouse,
    landing: str,
    patterns: Sequence[str] = deliveries.CSV_PATTERNS,
) -> StageResult:
    """Append the files under ``landing`` that match any pattern to bronze, skipping file names already loaded.

    Well-formed lines become documents and malformed lines are quarantined; lines are never shuffled. The result
    lists ignored files: those matching no pattern, and those starting with ``_`` or ``.``, which Spark can't read.
    """
    spark = warehouse.spark
    deliveries.require_landing(spark, landing)
    files_df = deliveries.list_landed_files(spark, landing, patterns)
    return load_files(
        warehouse, files_df, deliveries.list_hidden_entries(spark, landing)
    )


def load_files(
    warehouse: Warehouse, files_df: DataFrame, hidden_paths: Sequence[str] = ()
) -> StageResult:
    """Load the files marked ``wanted`` by ``deliveries.list_landed_files`` that are not in the bronze manifest.

    No other files are opened.
    """
    bronze = warehouse.bronze
    loads = []
    ignored_summary = {"ignored_files": 0, "ignored": []}

    def record_ignored(paths: Sequence[str]) -> None:
        for path in paths:
            logger.warning("Not loading %s, because of its name", path)
        ignored_summary["ignored_files"] += len(paths)
        ignored_summary["ignored"] = [*ignored_summary["ignored"], *paths][
            :MAX_LISTED_IGNORED_FILES
        ]

    record_ignored(hidden_paths)
    bronze.documents.recover()
    with Scratch(warehouse.spark) as scratch:
        new_files_df = (
            files_df.join(bronze.files(), deliveries.FILE_KEY, "left_anti")
            .select("path", "wanted")
            .hint("rebalance")
        )
        for batch in batched(
            scratch.materialize(new_files_df).toLocalIterator(), FILES_PER_LOAD
        ):
            record_ignored([file.path for file in batch if not file.wanted])
            if paths := [escape_glob(file.path) for file in batch if file.wanted]:
                loads.append(
                    bronze.load(
                        deliveries.to_documents(
                            deliveries.read_lines(warehouse.spark, paths)
                        )
                    )
                )
    loaded_count = sum(load.loaded for load in loads)
    quarantined_count = sum(load.quarantined for load in loads)
    details = {
        "load_ids": [load.load_id for load in loads if load.loaded or load.quarantined],
        **ignored_summary,
    }
    return StageResult(
        SUCCESS,
        processed=loaded_count + quarantined_count,
        inserted=loaded_count,
        failed=quarantined_count,
        details=details,
    )
