"""Export reports for analysis outside the warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from boomgate.reports import calendar
from boomgate.reports.registry import STANDARD_PACK
from boomgate.session import run_concurrently
from boomgate.storage.warehouse import Warehouse


def export_report_pack(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite ``output_dir/NAME`` with each standard report and return DataFrames backed by the exported files.

    Parquet is used because CSV would not distinguish null, empty and whitespace-padded strings.
    """
    spark = warehouse.spark
    layers = warehouse.layers()

    def export_report(name: str) -> DataFrame:
        report = STANDARD_PACK[name]
        report_df = report.build(*(getattr(layers, table) for table in report.tables))
        report_df.write.parquet(f"{output_dir}/{name}", "overwrite")
        return spark.read.schema(report_df.schema).parquet(f"{output_dir}/{name}")

    return run_concurrently(
        spark, {name: partial(export_report, name) for name in STANDARD_PACK}
    )


def export_executive_summary(daily_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest 30 dates to ``output_dir/executive_daily`` as one CSV file and return it as a DataFrame."""
    report_df = calendar.executive_daily(daily_df)
    path = f"{output_dir}/executive_daily"
    report_df.write.csv(path, "overwrite", header=True)
    return daily_df.sparkSession.read.csv(path, report_df.schema, header=True)
