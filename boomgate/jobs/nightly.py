"""Nightly pipeline: load CSV files through bronze, silver and gold, then validate the result."""

from collections.abc import Sequence
from datetime import datetime

from boomgate.jobs.extract import extract
from boomgate.jobs.load import load, load_changes
from boomgate.jobs.stages import JobRun, StageResult
from boomgate.jobs.transform import transform, transform_new_loads
from boomgate.jobs.validate import validate
from boomgate.sources.deliveries import CSV_PATTERNS, require_landing
from boomgate.storage.warehouse import Warehouse

# Job and stage names used in the run log.
JOB = "nightly_access_load"
EXTRACT = "extract_to_bronce"
TRANSFORM = "transform_to_silver"
LOAD = "load_to_gold"
VALIDATE = "validate_data"

RETRIES = 2


def run_nightly(
    warehouse: Warehouse,
    landing: str,
    *,
    execution_date: datetime | None = None,
    patterns: Sequence[str] = CSV_PATTERNS,
    rebuild: bool = False,
    retries: int = RETRIES,
    retry_delay: float = 0.0,
) -> dict[str, StageResult]:
    """Run the four stages, each reading the previous stage's stored output, and return their results.

    Runs are incremental by default: only new files are parsed and aggregated into gold. This produces the same
    rows as ``rebuild``, which recomputes silver and gold from all of bronze and is required when a rule changes.

    An interrupted run is always safe to restart; reusing its ``execution_date`` also skips completed stages.
    Retries within a run don't reparse the documents. Missing input raises an error before anything is written.
    """
    require_landing(warehouse.spark, landing)
    stages = {
        EXTRACT: lambda: extract(warehouse, landing, patterns),
        TRANSFORM: lambda: (
            transform(warehouse) if rebuild else transform_new_loads(warehouse)
        ),
        LOAD: lambda: load(warehouse) if rebuild else load_changes(warehouse),
        VALIDATE: lambda: validate(warehouse),
    }
    with warehouse.attempts.retrying():
        return JobRun(warehouse.run_log, JOB, execution_date).execute(
            stages, retries=retries, retry_delay=retry_delay
        )
