"""Split silver into accepted and rejected rows for consumers that rely on its column constraints."""

from pyspark.sql import DataFrame

from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.operators.constraints import violations
from boomgate.schemas import SILVER_SCHEMA
from boomgate.session import run_concurrently
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse

ACCEPTED = TableSpec("silver_accepted", SILVER_SCHEMA)
REJECTED = TableSpec("silver_rejected", {**SILVER_SCHEMA, "violations": "string"})


def enforce_constraints(warehouse: Warehouse, silver_df: DataFrame) -> StageResult:
    """Write the rows that satisfy every constraint, and quarantine the rest unchanged with their violations.

    ``silver_df`` is scanned once for each of the two output tables, so it should already be materialized.
    """
    checked_df = silver_df.withColumn("violations", violations())
    row_counts = run_concurrently(
        warehouse.spark,
        {
            "accepted": lambda: warehouse.table(ACCEPTED).replace(
                checked_df.filter("violations = ''")
            ),
            "rejected": lambda: warehouse.table(REJECTED).replace(
                checked_df.filter("violations <> ''")
            ),
        },
    )
    return StageResult(
        SUCCESS,
        processed=sum(row_counts.values()),
        inserted=row_counts["accepted"],
        failed=row_counts["rejected"],
    )
