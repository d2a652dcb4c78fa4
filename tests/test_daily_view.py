"""Tests that the daily view reads raw access records once and handles edge cases."""

import pytest

from boomgate.plans import facts, inputs
from tests.building import access, assign_missing_ids, write_datasets
from tests.comparing import assert_same_rows, run_duckdb_sql

# Synthetic test data, including the corrupted fields.
EDGE_CASE_ACCESSES = [
    access(),
    access(),
    access("2024-03-07 09:00:00", barra_acceso="2", vacacional="sí"),
    access("2024-03-10 09:00:00", barra_acceso=None),
    access(anio=None),
    access(fecha=" 2024-03-07 "),
    access(placa=None, descanso_oficial="sí"),
    access(tipo_vehiculo=""),
]


@pytest.mark.parametrize("accesses", [EDGE_CASE_ACCESSES, []], ids=["odd", "none"])
def test_each_access_is_read_once(spark, tmp_path, monkeypatch, accesses):
    input_dir = write_datasets(tmp_path, access_records=assign_missing_ids(accesses))
    records_df = inputs.records(spark, input_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        inputs,
        "records",
        lambda *_: records_df.mapInArrow(count_rows, records_df.schema),
    )
    assert_same_rows(
        facts.daily_consolidated_view(spark, input_dir),
        run_duckdb_sql(facts.DAILY_CONSOLIDATED_VIEW_SQL, input_dir),
    )
    assert rows_read.value == len(accesses)
