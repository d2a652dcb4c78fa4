"""Tests that changes to a loaded warehouse are idempotent and order-independent."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from boomgate.jobs.corrections import UNMATCHED_CORRECTIONS, merge_corrections
from boomgate.jobs.deletions import WITHDRAWN_FILES, delete_documents, withdraw_files
from boomgate.jobs.load import load, load_changes
from boomgate.jobs.quarantine import ACCEPTED, REJECTED, enforce_constraints
from boomgate.jobs.setup import (
    STANDARD_CATALOG,
    add_observed_types_to_catalog,
    initialize,
)
from boomgate.jobs.star import load_star
from boomgate.jobs.transform import append_to_silver, overwrite_silver, transform
from boomgate.jobs.upserts import upsert_load
from boomgate.operators import gold
from boomgate.operators.layers import Layers
from boomgate.operators.silver import clean
from boomgate.plans import loads, upkeep
from boomgate.plans.layer_sql import RECORD_LAYER_CTES
from boomgate.schemas import CORRECTION_SCHEMA, SILVER_SCHEMA
from boomgate.storage.sql import CRITICAL_HOURS_VIEW, DAILY_VIEW, run_statement
from boomgate.storage.warehouse import DAILY_OCCUPANCY, HOURLY_ACCESS, VEHICLE_SUMMARY
from tests.building import (
    access,
    as_json,
    daily_with_barriers,
    documents,
    make_df,
    assign_missing_ids,
    records,
    silver,
)
from tests.comparing import (
    assert_same_rows,
    bag,
    list_parquet_files,
    count_parquet_rows,
    run_duckdb_sql,
    collect_sorted_tuples,
)

MARCH = "2024-03-07 07:05:09"
APRIL = "2024-04-01 10:00:00"


def make_correction(correction_id, bronce_id, day, record):
    return {
        "correction_id": correction_id,
        "bronce_id": bronce_id,
        "corrected_at": datetime(2024, 5, day),
        **record,
    }


def collect_duplicate_markers(warehouse):
    return collect_sorted_tuples(
        warehouse.silver.read(), "bronce_id", "duplicate_marker"
    )


def ids(spark, *bronce_ids):
    return make_df(
        spark, {"bronce_id": "bigint"}, [(bronce_id,) for bronce_id in bronce_ids]
    )


def assert_gold_consistent_with_silver(warehouse):
    layers = warehouse.layers()
    assert list(map(bag, layers[1:])) == list(
        map(bag, Layers.derived_from(layers.silver)[1:])
    )
    assert_same_rows(warehouse.daily.contents(), daily_with_barriers(layers.silver))


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse where access records 1 and 2 are duplicates and record 3 is unique."""
    warehouse.bronze.adopt(
        documents(
            spark, [as_json(access(timestamp)) for timestamp in (MARCH, MARCH, APRIL)]
        )
    )
    transform(warehouse)
    return warehouse


def test_correction_updates_duplicate_markers_on_other_rows_and_propagates_to_gold(
    spark, loaded
):
    load(loaded)
    merge_corrections(
        loaded,
        make_df(
            spark,
            CORRECTION_SCHEMA,
            [make_correction(1, 2, 1, access(APRIL, tipo_vehiculo="suv"))],
        ),
    )
    assert collect_duplicate_markers(loaded) == [
        (1, None),
        (2, "DUPLICADO"),
        (3, "DUPLICADO"),
    ]

    merge_corrections(
        loaded,
        make_df(
            spark, CORRECTION_SCHEMA, [make_correction(2, 1, 1, access(fecha=None))]
        ),
    )
    load_changes(loaded)
    assert loaded.hourly.read().filter("month(fecha) = 3").isEmpty()
    assert_gold_consistent_with_silver(loaded)


def test_latest_correction_applies_regardless_of_arrival_order_and_survives_rebuild(
    spark, loaded
):
    latest = make_correction(6, 3, 2, access(placa="WIN-1"))
    superseded = [
        make_correction(5, 3, 2, access(placa="TIE-1")),
        make_correction(9, 3, 1, access(placa="OLD-1")),
    ]
    unmatched = [
        make_correction(10, None, 1, access()),
        make_correction(11, 77, 1, access()),
    ]
    for batch in ([latest, latest, *unmatched], [*superseded, *unmatched, *unmatched]):
        merge_corrections(loaded, make_df(spark, CORRECTION_SCHEMA, batch))

    merged_rows = bag(loaded.silver.contents())
    assert collect_sorted_tuples(
        loaded.silver.read().filter("bronce_id = 3"), "placa", "correction_id"
    ) == [("WIN-1", 6)]
    assert collect_sorted_tuples(
        loaded.table(UNMATCHED_CORRECTIONS).read(), "correction_id"
    ) == [(10,), (11,)]
    transform(loaded)
    assert bag(loaded.silver.contents()) == merged_rows


@pytest.mark.parametrize(("broadcast_keys", "scans"), [(14, 1), (13, 2)])
def test_merge_scans_silver_once_when_keys_fit_broadcast_limit(
    spark, warehouse, monkeypatch, broadcast_keys, scans
):
    missing_time = access(hora=None, placa=None)
    other_vehicle = access(APRIL, placa="BBB-222")
    existing = assign_missing_ids(
        [
            missing_time,
            missing_time,
            access(MARCH),
            access(APRIL),
            other_vehicle,
            other_vehicle,
            access(APRIL, placa=None),
        ]
    )
    existing += [
        access(MARCH, placa=plate, bronce_id=8) for plate in ("CCC-333", "DDD-444")
    ]
    existing += [access(MARCH, bronce_id=None)]
    updates = {
        1: access(APRIL),
        3: access(APRIL, placa=None),
        8: access(fecha=" 2024-06-01 "),
    }
    batch = [make_correction(n, n, 1, update) for n, update in updates.items()] * 2 + [
        make_correction(9, None, 1, other_vehicle)
    ]
    overwrite_silver(warehouse, records(spark, existing))

    reads = []
    original_located = warehouse.silver.located
    monkeypatch.setattr("boomgate.jobs.corrections.MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(
        warehouse.silver,
        "located",
        lambda months=None: reads.append(months) or original_located(months),
    )
    result = merge_corrections(warehouse, make_df(spark, CORRECTION_SCHEMA, batch))
    assert len(reads) - reads.count([]) == scans
    assert (result.processed, result.inserted, result.failed) == (7, 4, 1)

    expected_df = silver(
        spark, [record | updates.get(record["bronce_id"], {}) for record in existing]
    )
    assert_same_rows(
        warehouse.silver.read().select(*SILVER_SCHEMA),
        expected_df.select(*SILVER_SCHEMA),
    )


def test_merge_without_corrections_is_noop(spark, loaded):
    result = merge_corrections(loaded, make_df(spark, CORRECTION_SCHEMA, []))
    assert (result.processed, result.inserted, result.failed) == (0, 0, 0)
    assert (
        not loaded.silver.amendments.exists() and not loaded.silver.uncounted.exists()
    )


def test_delete_documents_nulls_references_and_keeps_silver_rows(spark, loaded):
    for _ in range(2):
        delete_documents(loaded, ids(spark, 1, 1, 2, 99))
        assert collect_sorted_tuples(loaded.bronze.read(), "bronce_id") == [(3,)]
        assert collect_duplicate_markers(loaded) == [
            (None, "DUPLICADO"),
            (None, "DUPLICADO"),
            (3, None),
        ]


def test_orphaned_row_is_still_marked_as_duplicate(spark, loaded):
    delete_documents(loaded, ids(spark, 3))
    append_to_silver(loaded, clean(records(spark, [access(APRIL, bronce_id=4)])))
    assert collect_duplicate_markers(loaded) == [
        (bronce_id, "DUPLICADO") for bronce_id in (None, 1, 2, 4)
    ]


def test_rebuild_preserves_orphaned_rows(spark, loaded):
    delete_documents(loaded, ids(spark, 1))
    rows_before = bag(loaded.silver.contents())
    transform(loaded)
    assert bag(loaded.silver.contents()) == rows_before


def test_append_to_silver_is_idempotent(spark, warehouse):
    overwrite_silver(
        warehouse,
        records(spark, [access(MARCH), access(APRIL), access(hora=None, placa=None)]),
    )
    late_df = clean(
        records(
            spark,
            [access(MARCH, bronce_id=0), access(fecha="?", placa=None, bronce_id=9)],
        )
    )

    assert [append_to_silver(warehouse, late_df) for _ in range(2)] == [2, 0]
    assert dict(collect_duplicate_markers(warehouse)) == {
        2: None,
        **dict.fromkeys([0, 1, 3, 9], "DUPLICADO"),
    }


def test_one_change_per_month_writes_incrementally_without_rewriting_silver_files(
    spark, warehouse, monkeypatch
):
    months = range(1, 13)
    history = [
        access(f"2023-{month:02}-01 07:00:00", placa=f"OLD-{n}")
        for n in range(100)
        for month in months
    ]
    overwrite_silver(warehouse, records(spark, history))
    load(warehouse)
    tables = (warehouse.silver, warehouse.silver.amendments, warehouse.silver.uncounted)

    def count_rows_written(apply_change):
        files_before = [list_parquet_files(table.path) for table in tables]
        apply_change()
        assert files_before[0] <= list_parquet_files(warehouse.silver.path)
        return [
            count_parquet_rows(list_parquet_files(table.path) - files)
            for table, files in zip(tables, files_before)
        ]

    duplicates_df = clean(
        records(
            spark, [record | {"bronce_id": -n} for n, record in enumerate(history[:12])]
        )
    )
    assert count_rows_written(lambda: append_to_silver(warehouse, duplicates_df)) == [
        12,
        12,
        12,
    ]
    corrections = [
        make_correction(
            n, n, 1, history[n - 1] | {"placa": "NEW-1", "barra_acceso": "2"}
        )
        for n in months
    ]
    assert count_rows_written(
        lambda: merge_corrections(
            warehouse, make_df(spark, CORRECTION_SCHEMA, corrections)
        )
    ) == [12, 24, 24]
    assert count_rows_written(
        lambda: delete_documents(warehouse, ids(spark, *range(13, 25)))
    ) == [0, 12, 0]
    assert warehouse.silver.read().agg(
        F.count("duplicate_marker"), F.count("bronce_id")
    ).first() == (0, 1200)

    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse.silver,
            "located",
            lambda *_: pytest.fail("Silver was read again."),
        )
        assert load_changes(warehouse).processed == 36
    assert_gold_consistent_with_silver(warehouse)


def test_amendments_over_limit_are_compacted_into_base_files(
    spark, loaded, monkeypatch
):
    delete_documents(loaded, ids(spark, 3))
    monkeypatch.setattr("boomgate.storage.silver.MAX_AMENDMENTS", 2)
    merge_corrections(
        loaded,
        make_df(spark, CORRECTION_SCHEMA, [make_correction(1, 2, 1, access(APRIL))]),
    )

    expected = [(None, "DUPLICADO"), (1, None), (2, "DUPLICADO")]
    assert (
        not loaded.silver.amendments.exists()
        and collect_duplicate_markers(loaded) == expected
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(loaded.silver.path), "bronce_id", "duplicate_marker"
        )
        == expected
    )


def test_withdraw_files_rolls_back_all_layers(spark, loaded):
    load(loaded)
    rows_before = [
        bag(table.contents())
        for table in (loaded.bronze.documents, loaded.silver, *loaded.gold)
    ]
    payloads = [
        as_json(access(APRIL, vacacional="sí")),
        as_json(access("2025-01-01 09:00:00", tipo_vehiculo="suv")),
        "{",
    ]
    bad_file_df = documents(spark, payloads).withColumns(
        {"source_file": F.lit("Gate.csv"), "bronce_id": F.col("bronce_id") + 9}
    )
    loaded.bronze.adopt(bad_file_df)
    transform(loaded)
    load(loaded)

    for _ in range(2):
        withdraw_files(loaded, bad_file_df)
        assert [
            bag(table.contents())
            for table in (loaded.bronze.documents, loaded.silver, *loaded.gold)
        ] == rows_before
    assert collect_sorted_tuples(
        loaded.table(WITHDRAWN_FILES).read(), "source_file", "documents"
    ) == [("Gate.csv", 3)]
    assert loaded.unreadable.read().isEmpty()


def test_star_schema_has_all_valid_accesses_and_one_id_per_vehicle(spark, awkward_dir):
    facts_df = loads.star_schema_load(spark, awkward_dir)
    assert_same_rows(
        facts_df.drop("vehiculo_id"),
        run_duckdb_sql(loads.FACTS_WITHOUT_VEHICLE_IDS_SQL, awkward_dir),
    )
    vehicles = set(collect_sorted_tuples(facts_df, "vehiculo_id", "placa_norm"))
    assert len(vehicles) == len(dict(vehicles)) == len(set(dict(vehicles).values()))


def test_star_schema_reload_overwrites_existing_tables(spark, warehouse):
    for accesses in (
        [access(APRIL, placa="OLD-1")],
        [access(placa=" aaa-111-a"), access(tipo_vehiculo="moto")],
    ):
        load_star(warehouse, silver(spark, accesses), warehouse.catalog.read())
    statement = "SELECT * FROM fact_access FULL JOIN dim_vehicle USING (vehiculo_id) FULL JOIN dim_date USING (fecha)"
    actual = collect_sorted_tuples(
        run_statement(warehouse, statement), "placa_norm", "tipo_habitual", "dia_semana"
    )
    assert actual == [("AAA-111-A", "moto", "Thursday")] * 2


@pytest.mark.parametrize(
    ("kept", "rebuild"),
    [
        (HOURLY_ACCESS, gold.hourly_access),
        (DAILY_OCCUPANCY, daily_with_barriers),
        (VEHICLE_SUMMARY, gold.vehicle_summary),
    ],
    ids=["hourly", "daily", "summary"],
)
def test_upsert_load_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, kept, rebuild
):
    first_batch = [access(MARCH), access(APRIL, tipo_vehiculo="moto")]
    second_batch = [
        access(MARCH, vacacional="sí"),
        *[access("2024-03-07 13:00:00")] * 3,
        access(APRIL, tipo_vehiculo="suv"),
    ]
    for load_id, accesses in ((1, first_batch), (2, second_batch), (2, second_batch)):
        upsert_load(warehouse, clean(records(spark, accesses)), load_id, kept)
    assert_same_rows(
        warehouse.table(kept).contents(),
        rebuild(clean(records(spark, first_batch + second_batch))),
    )


def test_rows_violating_constraints_are_quarantined_without_truncation(
    spark, warehouse
):
    accesses = [
        access(),
        access(placa="", foto="f" * 255),
        access(hora=None, placa="AB12" + " " * 17, foto="f" * 256),
    ]
    result = enforce_constraints(warehouse, silver(spark, accesses))

    assert (result.inserted, result.failed) == (2, 1)
    assert collect_sorted_tuples(warehouse.table(ACCEPTED).read(), "bronce_id") == [
        (1,),
        (2,),
    ]
    rejected = collect_sorted_tuples(
        warehouse.table(REJECTED).read(), "foto", "violations"
    )
    assert rejected == [("f" * 256, "hora_null,ts_null,placa_length,foto_length")]


def test_initialize_is_idempotent_and_views_reflect_table_updates(spark, warehouse):
    assert initialize(warehouse) == len(STANDARD_CATALOG)
    assert (
        spark.table(DAILY_VIEW).isEmpty() and spark.table(CRITICAL_HOURS_VIEW).isEmpty()
    )

    overwrite_silver(
        warehouse,
        records(spark, [access("2024-03-10 07:00:00", capacidad_sobrepasada="sí")]),
    )
    load(warehouse)
    assert collect_sorted_tuples(
        spark.table(DAILY_VIEW), "dia_semana", "dia_semana_num"
    ) == [("Sunday", 0)]
    assert initialize(warehouse) == 0
    assert collect_sorted_tuples(
        spark.table(CRITICAL_HOURS_VIEW), "hora", "nivel_ocupacion"
    ) == [(7, "Alto")]


def test_add_observed_types_to_catalog_is_idempotent(spark, warehouse):
    initialize(warehouse)
    observed_df = silver(
        spark,
        [
            access(tipo_vehiculo=vehicle_type)
            for vehicle_type in ("Bici", "bici", "otro", None, "x" * 50, "x" * 51)
        ],
    )
    assert [
        add_observed_types_to_catalog(warehouse, observed_df) for _ in range(2)
    ] == [2, 0]


def test_catalog_insert_preserves_existing_entries_and_assigns_unique_ids(
    spark, awkward_dir
):
    expected_sql = f"""{RECORD_LAYER_CTES}
    SELECT *, false AS inserted FROM vehicle_catalog
    UNION ALL BY NAME
    SELECT DISTINCT tipo_vehiculo, true AS es_activo, true AS inserted
    FROM silver ANTI JOIN vehicle_catalog USING (tipo_vehiculo) WHERE length(tipo_vehiculo) <= 50"""
    catalog_df = upkeep.catalog_insert_if_absent(spark, awkward_dir)

    without_new_ids_df = catalog_df.selectExpr(
        "* EXCEPT (tipo_id)", "IF(inserted, NULL, tipo_id) AS tipo_id"
    )
    assert_same_rows(without_new_ids_df, run_duckdb_sql(expected_sql, awkward_dir))
    assert catalog_df.selectExpr("count(DISTINCT tipo_id) = count(*)").first()[0]
