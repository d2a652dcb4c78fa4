"""Validation stage: reconcile counts across layers and check data quality against thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.functions.arithmetic import zero_if_null, percent
from boomgate.jobs.stages import SUCCESS, StageResult
from boomgate.operators.frames import union_with_label
from boomgate.storage.scratch import Scratch
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse

# Data quality thresholds that a normal load meets, as percentages of silver rows.
MIN_VALID_PERCENT = 95
MAX_DUPLICATE_PERCENT = 1

VALIDATION_REPORT = TableSpec(
    "validation_report",
    {
        "check_name": "string",
        "observed": "double",
        "expected": "double",
        "passed": "boolean",
    },
)


def compute_layer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return a single row of metrics for all layers, scanning each layer once."""
    layers = warehouse.layers()

    def compute_totals(name: str) -> DataFrame:
        return getattr(layers, name).selectExpr(
            f"count(*) AS {name}_rows", f"sum(total_accesos) AS {name}_total"
        )

    per_layer_df = union_with_label(
        "layer",
        {
            "bronze": warehouse.bronze.read().selectExpr("count(*) AS bronze_rows"),
            "silver": layers.silver.selectExpr(
                "count(*) AS silver_rows",
                "count_if(is_valid) AS valid_rows",
                "count_if(is_valid AND fecha IS NOT NULL AND hora IS NOT NULL AND anio IS NOT NULL) AS countable_rows",
                "count(tipo_vehiculo) AS typed_rows",
                "count(duplicate_marker) AS duplicate_rows",
            ),
            **{
                name: compute_totals(name)
                for name in ("hourly", "daily", "summary", "bands")
            },
        },
    )
    return per_layer_df.agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in per_layer_df.columns[1:]]
    ).withColumns(
        {
            "valid_percent": zero_if_null(percent("valid_rows", "silver_rows")),
            "duplicate_percent": zero_if_null(percent("duplicate_rows", "silver_rows")),
        }
    )


def evaluate_checks(metrics_df: DataFrame) -> DataFrame:
    """Evaluate the metrics and return one row per check. Failed checks are reported rather than raised."""

    def build_check(name: str, comparison: str, expected: str | int) -> Column:
        return F.expr(
            f"struct('{name}' AS check_name, double({name}) AS observed, double({expected}) AS expected, "
            f"{name} {comparison} {expected} AS passed)"
        )

    return metrics_df.select(
        F.inline(
            F.array(
                build_check("silver_rows", "=", "bronze_rows"),
                build_check("hourly_total", "=", "countable_rows"),
                build_check("daily_total", "=", "hourly_total"),
                build_check("summary_total", "=", "typed_rows"),
                build_check("valid_percent", ">=", MIN_VALID_PERCENT),
                build_check("duplicate_percent", "<", MAX_DUPLICATE_PERCENT),
            )
        )
    )


def validate(warehouse: Warehouse) -> StageResult:
    """Write the validation report and return a result with the metrics and the names of any failed checks."""
    with Scratch(warehouse.spark) as scratch:
        metrics_df = scratch.materialize(compute_layer_metrics(warehouse))
        report_df = evaluate_checks(metrics_df)
        warehouse.table(VALIDATION_REPORT).replace(report_df)
        failed_checks = [
            row.check_name for row in report_df.filter("NOT passed").collect()
        ]
        return StageResult(
            SUCCESS,
            details={**metrics_df.first().asDict(), "failed_checks": failed_checks},
        )
