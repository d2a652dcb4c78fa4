"""Test running ad hoc analyst SQL against a warehouse."""

from datetime import date

import pytest

from boomgate.jobs.load import load
from boomgate.jobs.transform import overwrite_silver
from boomgate.storage.files import Location
from boomgate.storage.sql import (
    CRITICAL_HOURS_VIEW,
    SPANISH_NAMES,
    NonQueryStatementError,
    create_analyst_views,
    run_script,
    run_statement,
    split_script,
    to_spark_dialect,
)
from tests.building import access, records
from tests.comparing import list_parquet_files, collect_sorted_tuples


@pytest.mark.parametrize(
    ("statement", "quoted"),
    [
        (
            "SELECT d.año, count(*) AS días_únicos",
            "SELECT d.`año`, count(*) AS `días_únicos`",
        ),
        ("SELECT 'Día Normal', \"sí\", `año`, 'l\\'été', 'l''été'", None),
        (
            "SELECT 1 -- l'año\n, año /* it's\n año */",
            "SELECT 1 -- l'año\n, `año` /* it's\n año */",
        ),
    ],
)
def test_only_bare_accented_identifiers_are_quoted(statement, quoted):
    assert to_spark_dialect(statement) == (quoted or statement)


def test_all_view_names_resolve_in_empty_warehouse(warehouse):
    count_sql = " UNION ALL ".join(
        f"SELECT count(*) AS n FROM {name}"
        for pair in SPANISH_NAMES.items()
        for name in pair
    )
    assert collect_sorted_tuples(run_statement(warehouse, count_sql), "n") == [
        (0,)
    ] * 2 * len(SPANISH_NAMES)


def test_statement_supports_spanish_identifiers_and_named_parameters(spark, warehouse):
    overwrite_silver(
        warehouse,
        records(
            spark, [access(), access(hora="08:00:00"), access(tipo_vehiculo="moto")]
        ),
    )
    load(warehouse)
    statement = """
        SELECT DATE(timestamp) AS día, v.día_semana_num, v.año, max(EXTRACT(HOUR FROM timestamp))::INT AS última_hora
        FROM plata_parking JOIN v_resumen_diario_consolidado v USING (fecha, tipo_vehiculo)
        WHERE tipo_vehiculo = :kind GROUP BY ALL;"""
    result_df = run_statement(warehouse, statement, {"kind": "sedan"})
    assert collect_sorted_tuples(
        result_df, "día", "día_semana_num", "año", "última_hora"
    ) == [(date(2024, 3, 7), 4, 2024, 8)]


def test_numeric_cast_without_precision_preserves_decimals_and_large_values(warehouse):
    statement = """SELECT round(avg(h)::numeric, 1), CAST(max(h) * 1e12 AS DECIMAL),
                   min(h / 2)::numeric(3, 0), '::numeric' FROM VALUES (7), (8) AS hours(h)"""
    assert run_statement(warehouse, statement).first() == (7.5, 8e12, 4, "::numeric")


def test_scripts_are_split_outside_quotes_and_comments():
    script = "-- a; b\nSELECT ';', `;`, \"x;\" /* ; */;; /* empty */ ;\nSELECT 'it''s; fine' -- end;"
    assert split_script(script) == [
        script.partition(";;")[0],
        "\nSELECT 'it''s; fine' -- end;",
    ]


def test_script_continues_after_errors_and_rejects_writes(spark, warehouse):
    overwrite_silver(warehouse, records(spark, [access()]))
    load(warehouse)
    writes = [
        "INSERT INTO gold_vehicle_summary SELECT * FROM gold_vehicle_summary",
        "WITH s AS (FROM gold_vehicle_summary SELECT *) INSERT INTO gold_vehicle_summary SELECT * FROM s",
        "FROM gold_vehicle_summary INSERT INTO gold_vehicle_summary SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{warehouse.summary.path}' USING parquet SELECT 1",
        "DROP VIEW silver_access",
    ]
    queries = [
        "SELECT nothing",
        "SELECT raise_error('late')",
        "SELECT id FROM range(3) ORDER BY id DESC -- falling",
    ]
    files_before = list_parquet_files(warehouse.root)
    results = {}
    outcomes = run_script(
        warehouse,
        ";".join(writes + queries),
        lambda n, df: results.update({n: df.collect()}),
    )

    assert ["Only queries" in outcome.error for outcome in outcomes[:-1]] == [
        True
    ] * 5 + [False] * 2
    assert (
        results == {8: [(2,), (1,), (0,)]}
        and list_parquet_files(warehouse.root) == files_before
    )
    with pytest.raises(NonQueryStatementError):
        run_statement(warehouse, writes[0])


def test_view_raises_while_table_commit_is_incomplete(spark, warehouse):
    overwrite_silver(warehouse, records(spark, [access(capacidad_sobrepasada="sí")]))
    load(warehouse)
    create_analyst_views(warehouse)
    Location(spark, warehouse.hourly.journal.path).write_text("[]\n")
    with pytest.raises(Exception, match="has not finished"):
        spark.table(CRITICAL_HOURS_VIEW).collect()
    warehouse.hourly.recover()
    assert spark.table(CRITICAL_HOURS_VIEW).count() == 1
