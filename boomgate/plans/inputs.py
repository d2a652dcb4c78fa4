"""Shared input DataFrames and working directories for the predefined queries."""

from collections.abc import Callable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import wall_clock
from boomgate.jobs.nightly import JOB
from boomgate.jobs.stages import JobRun, StageResult, raise_on_failure
from boomgate.operators import gold
from boomgate.operators.silver import clean, format_validation_errors, to_silver
from boomgate.schemas import RAW_FIELDS, SILVER_SCHEMA
from boomgate.sources.archive import Archive
from boomgate.sources.datasets import read_dataset
from boomgate.sources.documents import parse_documents
from boomgate.storage.scratch import Scratch
from boomgate.storage.warehouse import Warehouse

# Incremental queries treat data that arrived at or after this cutoff as the new load.
NEW_LOAD_FROM = datetime(2025, 7, 1)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "access_records")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_documents")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver records without the duplicate marker, the only column that requires a shuffle."""
    return clean(records(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(records(spark, data_dir))


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_access(cleaned(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_occupancy(hourly(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.vehicle_summary(cleaned(spark, data_dir))


def is_new_load(arrival_col: str = "raw_loaded_at") -> Column:
    return F.col(arrival_col) >= wall_clock(NEW_LOAD_FROM)


def new_folder(spark: SparkSession, name: str) -> str:
    return Scratch(spark).path(name)


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse"))


def run_logged_stages(
    warehouse: Warehouse, stages: dict[str, Callable[[], StageResult]]
) -> DataFrame:
    """Execute the stages as a single job run and return its log entries, raising if any stage fails."""
    run = JobRun(warehouse.run_log, JOB)
    raise_on_failure(run.execute(stages))
    return run.entries()


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(read_dataset(spark, data_dir, "report_lines"))


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack all archived CSV files into a new landing directory and return its path."""
    landing_dir = new_folder(spark, "landing")
    read_archive(spark, data_dir).unpack(landing_dir)
    return landing_dir


def land_files_in_two_batches(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack the files in two batches split at NEW_LOAD_FROM, yielding the same landing directory after each."""
    archive = read_archive(spark, data_dir)
    landing_dir = new_folder(spark, "landing")
    for batch_filter in (~is_new_load("arrived_at"), is_new_load("arrived_at")):
        archive.unpack(landing_dir, archive.parts.filter(batch_filter))
        yield landing_dir


def flatten_silver(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the silver columns and any extra columns, with validation errors formatted as a string."""
    return format_validation_errors(rows).select(*SILVER_SCHEMA, *extra_cols)


def read_stored_daily(warehouse: Warehouse) -> DataFrame:
    """Read the daily table without its per-barrier counts."""
    return warehouse.daily.contents().drop(gold.BARRIER_COUNTS_COLUMN)


def read_flattened_bronze(warehouse: Warehouse) -> DataFrame:
    """Read the bronze table and parse each document into columns."""
    bronze_df = warehouse.bronze.read_for_parsing().withColumnsRenamed(
        {"anio": "meta_anio", "fecha": "meta_fecha"}
    )
    return parse_documents(bronze_df).select(
        "source_file", *RAW_FIELDS, "meta_anio", "meta_fecha"
    )
