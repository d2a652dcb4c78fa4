"""End-to-end CLI tests, from warehouse initialization to reporting."""

import json
from datetime import datetime

import pytest

from boomgate.cli import main
from tests.building import access, write_csv, write_parquet
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def run(warehouse, capsys):
    """Return a helper that runs a command on the warehouse, checks its exit status and returns its output."""

    def run_command(command, *args, status=0):
        assert main([command, warehouse.root, *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.out or captured.err

    return run_command


def test_stage_and_maintenance_commands(run, warehouse, landing, tmp_path):
    write_csv(
        landing / "gate.csv",
        [access(), access(hora="08:00:00"), access(tipo_vehiculo="bici", placa=None)],
    )
    assert json.loads(run("init"))["set_up"]["inserted"] == 7
    assert json.loads(run("transform"))["transform_to_silver"]["status"] == "NO_DATA"
    run("extract", landing / "gate.csv")
    assert (
        json.loads(run("transform", "--limit", 1))["transform_to_silver"]["inserted"]
        == 1
    )
    assert (
        json.loads(run("transform", "--incremental"))["transform_to_silver"]["inserted"]
        == 3
    )
    run("load")
    assert json.loads(run("validate"))["validate_data"]["details"]["hourly_total"] == 2

    [(first_id,), (second_id,), _] = collect_sorted_tuples(
        warehouse.silver.read(), "bronce_id"
    )
    correction = access(
        tipo_vehiculo="moto",
        correction_id=1,
        bronce_id=first_id,
        corrected_at=datetime(2024, 4, 1),
    )
    write_parquet(tmp_path / "fixes.parquet", "access_corrections", [correction])
    write_parquet(
        tmp_path / "requests.parquet", "bronze_deletions", [{"bronce_id": second_id}]
    )
    run("correct", tmp_path / "fixes.parquet")
    assert (
        json.loads(run("history", tmp_path / "fixes.parquet"))["write_history"][
            "inserted"
        ]
        == 4
    )
    run("delete", tmp_path / "requests.parquet")
    assert collect_sorted_tuples(
        warehouse.daily.read(), "tipo_vehiculo", "total_accesos"
    ) == [("moto", 1), ("sedan", 1)]
    assert warehouse.bronze.read().count() == 2
    assert json.loads(run("quarantine"))["enforce_constraints"]["failed"] == 1
    assert json.loads(run("catalog"))["add_seen_types"]["inserted"] == 1
    assert json.loads(run("star"))["load_star"]["details"]["fact_access"] == 2
    assert json.loads(run("withdraw", "gate.csv"))["withdraw_files"]["processed"] == 2
    run("compact")
    assert collect_sorted_tuples(warehouse.silver.read(), "bronce_id") == [(None,)]


def test_stream_nightly_and_report_commands(run, spark, landing, tmp_path):
    write_csv(landing / "first.csv", [access()])
    run("stream", "bronze", landing)
    write_csv(landing / "second.csv", [access()])
    assert (
        json.loads(run("nightly", landing, "--execution-date", "2024-03-08"))[
            "extract_to_bronce"
        ]["inserted"]
        == 1
    )

    assert "AAA-111-A" in run("report", "top_plates")
    run(
        "sql",
        "SELECT total_accesos FROM daily_consolidated",
        "--output",
        tmp_path / "answer",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "answer")), "total_accesos"
    ) == [(2,)]
    (tmp_path / "weekday.sql").write_text(
        "SELECT día_semana FROM oro_ocupacion_diaria;", encoding="utf-8"
    )
    assert "Thursday" in run("sql", "--file", tmp_path / "weekday.sql")
    failures = run(
        "sql", "DROP VIEW run_log; SELECT 1", "--output", tmp_path / "answers", status=1
    )
    assert (
        list(json.loads(failures)) == ["statement_1"]
        and (tmp_path / "answers" / "2").is_dir()
    )
    run("report", "duplicate_total", "--output", tmp_path / "sheet", "--format", "csv")
    assert [file.read_text() for file in (tmp_path / "sheet").glob("*.csv")] == [
        "total_duplicados\n2\n"
    ]
    run("export", tmp_path / "reports")
    assert len(list((tmp_path / "reports").iterdir())) == 20


def test_failures_return_nonzero_exit_status(run, tmp_path):
    assert "No CSV file" in run("nightly", tmp_path / "absent", status=1)
    assert json.loads(run("load", status=1))["load_to_gold"]["status"] == "FAILED"
