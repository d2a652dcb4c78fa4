"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest

from boomgate.jobs.transform import clean_documents, overwrite_silver
from boomgate.operators.silver import to_silver
from boomgate.plans import (
    calendar,
    capacity,
    cleaning,
    facts,
    inputs,
    plates,
    quality,
    vehicles,
)
from boomgate.sources.documents import parse_documents
from tests.building import access, as_json, documents, records

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000

QUERIES = [
    cleaning.silver_access,
    facts.gold_daily_occupancy,
    facts.gold_vehicle_summary,
    facts.daily_bar_breakdown,
    quality.validation_summary,
    quality.latest_anomalies,
    quality.dq_constraint_report,
    quality.orphan_references,
    quality.bronze_schema_drift,
    calendar.traffic_rollup,
    capacity.overcapacity_episodes,
    vehicles.access_by_category,
    plates.unusual_hours,
    plates.approx_frequent_plates,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_plans_fit_jit_limit_and_avoid_python_udfs_and_cross_joins(
    spark, awkward_dir, plan_of, query
):
    non_aqe_spark = spark.newSession()
    non_aqe_spark.conf.set("spark.sql.adaptive.enabled", False)
    df = query(non_aqe_spark, awkward_dir)

    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(df))
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_clean_documents_codegen_fits_jit_limit(spark, awkward_dir, plan_of):
    plan = plan_of(clean_documents(inputs.documents(spark, awkward_dir)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_bronze_parsing_uses_multiple_tasks_per_core_without_shuffle(
    spark, warehouse, plan_of
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    warehouse.bronze.adopt(
        documents(spark, [as_json(access())] * num_files).repartitionByRange(
            num_files, "bronce_id"
        )
    )
    records_df = warehouse.read("records")

    assert "Exchange" not in plan_of(records_df)
    assert (
        records_df.selectExpr("spark_partition_id()").distinct().count()
        == records_df.count()
        == num_files
    )


def test_hourly_table_uses_one_column_pruned_scan_and_one_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(facts.gold_hourly_access(spark, awkward_dir))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("foto|source_file|bronce_id|engomado", read_schema)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_count" in plan


def test_load_time_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(inputs.cleaned(spark, awkward_dir).where(inputs.is_new_load()))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(raw_loaded_at", plan)


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir, plan_of):
    filtered_df = parse_documents(inputs.documents(spark, awkward_dir)).where(
        "placa IS NOT NULL AND hora > '07'"
    )
    assert plan_of(filtered_df).count("from_json") == 1


def test_silver_read_prunes_month_partitions(spark, warehouse):
    overwrite_silver(
        warehouse, records(spark, [access(), access("2024-04-01 10:00:00")])
    )
    assert [
        path.split("/")[-2] for path in warehouse.silver.read([202404]).inputFiles()
    ] == ["ts_month=202404"]


def test_silver_write_shuffles_rows_once_without_range_sampling(
    spark, awkward_dir, plan_of
):
    plan = plan_of(to_silver(inputs.records(spark, awkward_dir), by_time=True))
    assert (
        "rangepartitioning" not in plan
        and len(re.findall(r"\) Exchange\nInput .*foto", plan)) == 1
    )


def test_silver_write_counts_keys_and_days_in_one_scan(spark, awkward_dir, plan_of):
    non_aqe_spark = spark.newSession()
    non_aqe_spark.conf.set("spark.sql.adaptive.enabled", False)
    plan = plan_of(
        to_silver(inputs.records(non_aqe_spark, awkward_dir), by_time=True), "simple"
    )
    # The other two scans read the data rows and the hot keys, if any.
    assert plan.count("FileScan") == 3


def test_duplicate_count_uses_one_scan_without_sort(spark, awkward_dir, plan_of):
    plan = plan_of(quality.duplicate_total(spark, awkward_dir))
    assert plan.count("ReadSchema") == 1 and "Sort" not in plan
