"""Tests for the nightly job's output, run log and failure recovery."""

import itertools
from datetime import date, datetime

import pytest
from pyspark import TaskContext

from boomgate.jobs import nightly
from boomgate.jobs.nightly import EXTRACT, LOAD, TRANSFORM, VALIDATE, run_nightly
from boomgate.jobs.stages import FAILED, NO_DATA, SKIPPED, SUCCESS, JobRun, StageResult
from boomgate.jobs.transform import clean_documents, transform
from boomgate.plans import loads
from boomgate.plans.layer_sql import LINE_LAYER_CTES
from boomgate.sources.deliveries import read_lines, to_documents
from boomgate.storage.files import Location
from boomgate.storage.warehouse import (
    TRIAL_SILVER,
    TRIAL_UNREADABLE_DOCUMENTS,
    Warehouse,
)
from tests.building import access, as_json, write_csv, documents
from tests.comparing import (
    assert_same_rows,
    bag,
    list_parquet_files,
    run_duckdb_sql,
    collect_sorted_tuples,
)

FIRST_NIGHT_ACCESSES = [
    access("2024-03-07 07:00:00"),
    access("2024-03-07 07:30:00", capacidad_sobrepasada="sí"),
    access("2024-03-07 13:00:00"),
    access("2024-02-01 08:00:00", tipo_vehiculo="moto"),
    access("2024-01-05 09:00:00", placa=None),
    '"unclosed',
]
SECOND_NIGHT_ACCESSES = [
    access("2024-03-07 13:00:00"),
    access("2024-02-01 09:00:00"),
    access("2025-01-02 09:00:00"),
]


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing the job's exception handlers."""


def get_statuses(results):
    return [result.status for result in results.values()]


def snapshot_warehouse(warehouse):
    """Return the contents of all layers, excluding IDs and audit timestamps."""
    bronze_df = warehouse.bronze.read().select("source_file", "raw_record")
    quarantine_df = warehouse.bronze.quarantined_lines().select(
        "source_file", "line_text"
    )
    layer_dfs = [
        bronze_df,
        quarantine_df,
        warehouse.silver.contents().drop("bronce_id"),
    ]
    return [
        bag(df) for df in (*layer_dfs, *(table.contents() for table in warehouse.gold))
    ]


def test_run_populates_all_layers_and_logs_each_stage(warehouse, landing):
    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    results = run_nightly(warehouse, str(landing))

    assert collect_sorted_tuples(
        warehouse.daily.read(),
        "fecha",
        "tipo_vehiculo",
        "total_accesos",
        "promedio_accesos_hora",
    ) == [
        (date(2024, 2, 1), "moto", 1, 1.0),
        (date(2024, 3, 7), "sedan", 3, 1.5),
    ]
    count_columns = ("records_processed", "records_inserted", "records_failed")
    assert collect_sorted_tuples(
        warehouse.run_log.read(), "log_id", "task_id", "status", *count_columns
    ) == [
        (1, EXTRACT, SUCCESS, 6, 5, 1),
        (2, TRANSFORM, SUCCESS, 5, 5, 1),
        (3, LOAD, SUCCESS, 5, 10, 0),
        (4, VALIDATE, SUCCESS, None, None, None),
    ]
    assert results[TRANSFORM].details["rango_fechas"] == "2024-01-05 a 2024-03-07"
    assert results[VALIDATE].details["valid_percent"] == 80
    assert results[VALIDATE].details["failed_checks"] == ["valid_percent"]

    first_snapshot = snapshot_warehouse(warehouse)
    run_nightly(warehouse, str(landing))
    assert snapshot_warehouse(warehouse) == first_snapshot


def test_missing_input_raises_without_writing_files(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_nightly(warehouse, str(tmp_path / "absent"))
    assert list(tmp_path.iterdir()) == []


def test_empty_bronze_skips_downstream_stages(warehouse, landing):
    write_csv(landing / "header only.csv", [])
    assert get_statuses(run_nightly(warehouse, str(landing))) == [
        SUCCESS,
        NO_DATA,
        SKIPPED,
        SKIPPED,
    ]
    assert not warehouse.silver.exists()


def test_failed_stage_is_retried_twice_and_run_is_resumable(
    warehouse, landing, monkeypatch
):
    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    execution_date = datetime(2024, 3, 8, 2)
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "transform_new_loads", lambda _: 1 / 0)
        results = run_nightly(warehouse, str(landing), execution_date=execution_date)
    assert get_statuses(results) == [SUCCESS, FAILED, SKIPPED, SKIPPED]
    assert (
        get_statuses(
            run_nightly(warehouse, str(landing), execution_date=execution_date)
        )
        == [SUCCESS] * 4
    )

    log_entries = [
        row[1:]
        for row in collect_sorted_tuples(
            warehouse.run_log.read(), "log_id", "task_id", "status", "error_message"
        )
    ]
    assert log_entries == [
        (EXTRACT, SUCCESS, None),
        *[(TRANSFORM, FAILED, "ZeroDivisionError: division by zero")] * 3,
        *[(task, SKIPPED, None) for task in (LOAD, VALIDATE)],
        *[(task, SUCCESS, None) for task in (TRANSFORM, LOAD, VALIDATE)],
    ]


@pytest.fixture
def parsed(monkeypatch):
    """Record the number of documents in each batch passed to the parser."""
    batch_sizes = []

    def count_and_clean(df):
        batch_sizes.append(df.count())
        return clean_documents(df)

    monkeypatch.setattr("boomgate.jobs.transform.clean_documents", count_and_clean)
    return batch_sizes


def inject_transient_failures(monkeypatch, table, method_name, times):
    original_write = getattr(table, method_name)
    call_counter = itertools.count(1)

    def flaky_write(df, **options):
        if next(call_counter) <= times:
            raise OSError("failed on purpose")
        return original_write(df, **options)

    monkeypatch.setattr(table, method_name, flaky_write)


def test_retries_do_not_reparse_documents(
    spark, warehouse, landing, tmp_path, monkeypatch, parsed
):
    lines_by_method = {
        "replace": [*FIRST_NIGHT_ACCESSES, ",,,", ",,,"],
        "append": [*SECOND_NIGHT_ACCESSES, ",,,"],
    }
    for method_name, lines in lines_by_method.items():
        write_csv(landing / f"{method_name}.csv", lines)
        inject_transient_failures(monkeypatch, warehouse.silver, method_name, times=2)
        results = run_nightly(warehouse, str(landing))
        assert (
            get_statuses(results) == [SUCCESS] * 4
            and results[TRANSFORM].processed == parsed[-1]
        )
    assert parsed == [7, 4]
    assert warehouse.run_log.read().filter(f"status = '{FAILED}'").count() == 4

    reference_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    run_nightly(reference_warehouse, str(landing))
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(reference_warehouse)


def test_parsed_documents_are_not_reused_after_retries_are_exhausted(
    warehouse, landing, monkeypatch, parsed
):
    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    inject_transient_failures(monkeypatch, warehouse.silver, "replace", times=3)
    assert get_statuses(run_nightly(warehouse, str(landing))) == [
        SUCCESS,
        FAILED,
        SKIPPED,
        SKIPPED,
    ]

    write_csv(landing / "second.csv", SECOND_NIGHT_ACCESSES)
    assert run_nightly(warehouse, str(landing))[TRANSFORM].inserted == 8
    assert parsed == [5, 8]


def test_log_ids_are_sequential_across_jobs(warehouse):
    for job in ("one", "another"):
        JobRun(warehouse.run_log, job, datetime(2024, 3, 8)).execute(
            {"task": lambda: StageResult(SUCCESS)}
        )
    log_df = warehouse.run_log.read().filter(
        "task_start_time <= task_end_time AND task_duration_seconds >= 0"
    )
    assert collect_sorted_tuples(log_df, "log_id", "dag_id") == [
        (1, "one"),
        (2, "another"),
    ]


def test_incremental_runs_match_rebuild_and_preserve_unchanged_files(
    warehouse, landing
):
    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    run_nightly(warehouse, str(landing))
    initial_files = list_parquet_files(warehouse.silver.path)

    write_csv(landing / "second.csv", SECOND_NIGHT_ACCESSES)
    assert run_nightly(warehouse, str(landing))[TRANSFORM].processed == len(
        SECOND_NIGHT_ACCESSES
    )
    assert initial_files < list_parquet_files(warehouse.silver.path)
    noop_results = run_nightly(warehouse, str(landing))
    assert [noop_results[task].processed for task in (EXTRACT, TRANSFORM, LOAD)] == [
        0,
        0,
        0,
    ]
    assert noop_results[TRANSFORM].details["rango_fechas"] == "2024-01-05 a 2025-01-02"
    summary_columns = (
        "run_no",
        "registros_nuevos",
        "total_registros",
        "duplicados_detectados",
    )
    assert collect_sorted_tuples(
        warehouse.validation_summaries.read(), *summary_columns
    ) == [(1, 5, 5, 0), (2, 3, 8, 2), (3, 0, 8, 2)]

    incremental_snapshot = snapshot_warehouse(warehouse)
    run_nightly(warehouse, str(landing), rebuild=True)
    assert incremental_snapshot == snapshot_warehouse(warehouse)


@pytest.mark.parametrize("rebuild", [False, True])
def test_recovery_from_repeated_crashes_matches_uninterrupted_run(
    spark, warehouse, landing, tmp_path, monkeypatch, rebuild
):
    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    run_nightly(warehouse, str(landing))
    write_csv(landing / "second.csv", SECOND_NIGHT_ACCESSES)
    reference_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    run_nightly(reference_warehouse, str(landing))

    # Every step records its progress in a small file. Crash each attempt just before it records its first new step.
    seen_steps = set()
    original_write_text = Location.write_text

    def write_or_crash(location, text):
        step = (location.path.rstrip("0123456789"), bool(text))
        if step not in seen_steps:
            seen_steps.add(step)
            raise SimulatedCrash
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", write_or_crash)
    for num_crashes in itertools.count():
        try:
            results = run_nightly(
                warehouse,
                str(landing),
                execution_date=datetime(2025, 1, 3),
                rebuild=rebuild,
            )
            break
        except SimulatedCrash:
            continue
    assert num_crashes >= 8 and get_statuses(results) == [SUCCESS] * 4
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(reference_warehouse)


def test_spark_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse, landing):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    write_csv(landing / "first.csv", FIRST_NIGHT_ACCESSES)
    write_csv(landing / "second.csv", SECOND_NIGHT_ACCESSES)
    load = warehouse.bronze.load(
        inject_task_failures(to_documents(read_lines(spark, str(landing))))
    )
    result = transform(warehouse, inject_task_failures(warehouse.bronze.read()))

    assert (
        load.loaded,
        load.quarantined,
        result.inserted,
        result.details["duplicados_detectados"],
    ) == (8, 1, 8, 2)
    assert len(set(collect_sorted_tuples(warehouse.silver.read(), "bronce_id"))) == 8


def test_trial_run_applies_limit_before_parsing_and_leaves_live_silver_unchanged(
    spark, warehouse
):
    documents_df = documents(
        spark, ["{cut", as_json(access()), "{}", as_json(access())]
    )
    transform(warehouse, documents_df)
    silver_snapshot = bag(warehouse.silver.read())
    result = transform(warehouse, documents_df, limit=3)

    assert (
        result.processed,
        result.inserted,
        result.details["documentos_descartados"],
    ) == (3, 2, 1)
    trial_rows = collect_sorted_tuples(
        warehouse.table(TRIAL_SILVER).read(),
        "bronce_id",
        "is_valid",
        "duplicate_marker",
    )
    assert trial_rows == [(2, True, None), (3, False, None)]
    assert collect_sorted_tuples(
        warehouse.table(TRIAL_UNREADABLE_DOCUMENTS).read(), "bronce_id"
    ) == [(1,)]
    assert bag(warehouse.silver.read()) == silver_snapshot


def test_logged_counts_match_reference_sql(spark, awkward_dir):
    expected_sql = f"""{LINE_LAYER_CTES}
    FROM (VALUES
        ('extract_to_bronce', 'SUCCESS', (SELECT count(*) FROM data_lines), (SELECT count(*) FROM bronze),
         (SELECT count(*) FROM data_lines WHERE NOT well_formed)),
        ('transform_to_silver', 'SUCCESS', (SELECT count(*) FROM bronze), (SELECT count(*) FROM silver),
         (SELECT count(*) FROM silver
          WHERE fecha IS NULL OR hora IS NULL OR ts IS NULL OR placa IS NULL OR anio IS NULL
             OR length(tipo_vehiculo) > 50 OR length(placa) > 20 OR length(foto) > 255)),
        ('load_to_gold', 'SUCCESS', (SELECT count(*) FROM silver),
         (SELECT count(*) FROM hourly) + (SELECT count(*) FROM daily) + (SELECT count(*) FROM summary)
         + (SELECT count(*) FROM bands), 0)
    ) logged(task_id, status, records_processed, records_inserted, records_failed)"""
    log_df = loads.run_log_append(spark, awkward_dir).filter(
        "task_duration_seconds >= 0"
    )
    assert_same_rows(
        log_df.drop("task_duration_seconds"), run_duckdb_sql(expected_sql, awkward_dir)
    )
