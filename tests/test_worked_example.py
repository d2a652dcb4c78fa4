"""Tests for report queries against hand-calculated results on a small set of access records.

Thursday 7 March 2024 has eight valid accesses in the 07:00 hour, and Saturday 9 March (a holiday) has two at night.
Three more are invalid. The data covers ties, nulls, a mistyped year, and averages that fall on a rounding midpoint.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from boomgate.plans import calendar, capacity, facts, plates, quality, vehicles
from boomgate.session import run_concurrently
from tests.building import (
    access,
    as_json,
    make_document_rows,
    assign_missing_ids,
    write_datasets,
)

THURSDAY = date(2024, 3, 7)
SATURDAY = date(2024, 3, 9)
NIGHT = datetime(2024, 3, 8, 2)
OVER_CAPACITY = {"capacidad_sobrepasada": "sí"}
ACCESSES = [
    access("2024-03-07 07:00:00", **OVER_CAPACITY),
    access("2024-03-07 07:00:00", engomado=None),
    *(
        access(f"2024-03-07 07:0{minute}:00", placa=f"BBB-{minute}")
        for minute in (1, 2, 3, 4)
    ),
    access("2024-03-07 07:30:00", anio="24", placa="aaa-111-a", vacacional="sí"),
    access(
        "2024-03-07 07:40:00", tipo_vehiculo="moto", barra_acceso=None, **OVER_CAPACITY
    ),
    access("2024-03-09 01:00:00", descanso_oficial="sí"),
    access("2024-03-09 23:00:00", barra_acceso="3"),
    access("2024-03-09 12:00:00", placa=None),
    access(fecha="?", tipo_vehiculo="Bici", **OVER_CAPACITY),
    access(fecha="?", tipo_vehiculo="bici", placa="CCC-1"),
]


def make_task_attempt(log_id, day, hour, status, duration_seconds=None, **counts):
    timestamps = {
        "execution_date": day and datetime(2024, 1, day),
        "task_start_time": datetime(2024, 2, 1, hour),
    }
    task = {"dag_id": "night", "task_id": "load", "status": status}
    return {
        "log_id": log_id,
        "task_duration_seconds": duration_seconds and Decimal(duration_seconds),
        **task,
        **timestamps,
        **counts,
    }


TASK_ATTEMPTS = [
    make_task_attempt(1, 1, 1, "FAILED", "9.00"),
    make_task_attempt(
        2, 1, 2, "success", "1.01", records_processed=800, records_inserted=1
    ),
    make_task_attempt(
        3, 2, 3, "SUCCESS", "50.00", records_processed=0, records_inserted=0
    ),
    make_task_attempt(4, 2, 3, "SUCCESS", "2.00"),
    make_task_attempt(5, 3, 4, None),
    make_task_attempt(6, None, 5, "SUCCESS", "70.00"),
]
TIMESTAMP_AND_TYPE_ERROR_PREFIX = (
    "timestamp_parsing_error | tipo_vehiculo_no_reconocido: "
)

# Expected rows for each query. Row order is ignored.
EXPECTED_RESULTS = {
    quality.validity_share: [(True, 10, 76.92), (False, 3, 23.08)],
    quality.validation_summary: [
        (13, 10, 3, 76.92, 2, 3, 7, "2024-03-07 a 2024-03-09")
    ],
    quality.duplicate_total: [(2,)],
    quality.error_breakdown: [
        ("placa_vacia", 1),
        (TIMESTAMP_AND_TYPE_ERROR_PREFIX + "Bici", 1),
        (TIMESTAMP_AND_TYPE_ERROR_PREFIX + "bici", 1),
    ],
    quality.sticker_log_validity: [
        ("Con Engomado", "Sin Bitácora", 12, 9, 75.0),
        ("Sin Engomado", "Sin Bitácora", 1, 1, 100.0),
    ],
    quality.latest_anomalies: [
        (12, None, "AAA-111-A", "bici", TIMESTAMP_AND_TYPE_ERROR_PREFIX + "Bici", None),
        (13, None, "CCC-1", "bici", TIMESTAMP_AND_TYPE_ERROR_PREFIX + "bici", None),
        (11, datetime(2024, 3, 9, 12), None, "sedan", "placa_vacia", None),
        *[
            (
                bronce_id,
                datetime(2024, 3, 7, 7),
                "AAA-111-A",
                "sedan",
                None,
                "DUPLICADO",
            )
            for bronce_id in (1, 2)
        ],
    ],
    quality.calendar_flag_conflicts: [
        (THURSDAY, "vacacional", 1, 7, False),
        (SATURDAY, "descanso_oficial", 1, 1, False),
    ],
    quality.dq_constraint_report: [
        *[(rule, 13, 2, 15.38, False) for rule in ("fecha_null", "ts_null")],
        *[(rule, 13, 1, 7.69, False) for rule in ("placa_null", "barra_domain")],
        *[
            (f"{column}_length", 13, 0, 0.0, True)
            for column in ("tipo", "placa", "foto")
        ],
        *[
            (rule, 13, 0, 0.0, True)
            for rule in ("hora_null", "anio_null", "hora_range")
        ],
        ("tipo_catalog", 13, 3, 23.08, False),
    ],
    quality.gold_key_violations: [
        ("gold_hourly_access", THURSDAY, 7, "sedan", 2, "24,2024", 7),
        ("gold_daily_occupancy", THURSDAY, None, "sedan", 2, "24,2024", 7),
    ],
    quality.orphan_references: [
        ("corrections", 99, 2),
        ("deletions", 98, 1),
        ("silver", 1, 1),
    ],
    quality.bronze_load_check: [(NIGHT.date(), 1, 14, 14)],
    quality.lineage_by_source_file: [
        (
            "gate.csv",
            14,
            1,
            10,
            3,
            2,
            NIGHT,
            datetime(2024, 3, 7, 7),
            datetime(2024, 3, 9, 23),
        )
    ],
    quality.layer_counts: [
        ("BRONCE - Datos Raw", 14, None, None),
        ("PLATA - Datos Limpios", 13, THURSDAY, SATURDAY),
        ("ORO - Accesos por Hora", 5, THURSDAY, SATURDAY),
        ("ORO - Ocupación Diaria", 4, THURSDAY, SATURDAY),
        ("ORO - Resumen Tipo Vehículo", 3, THURSDAY, SATURDAY),
    ],
    quality.task_reliability: [("night", "load", 3, 4, 1, 1, 1.505, 2.0)],
    quality.recent_task_runs: [
        (1, "night", "load", datetime(2024, 1, 1), 9.0, "FAILED", None, None, None),
        (2, "night", "load", datetime(2024, 1, 1), 1.01, "success", 800, 1, 0.13),
        (3, "night", "load", datetime(2024, 1, 2), 50.0, "SUCCESS", 0, 0, None),
        (4, "night", "load", datetime(2024, 1, 2), 2.0, "SUCCESS", None, None, None),
        (5, "night", "load", datetime(2024, 1, 3), None, None, None, None, None),
        (6, "night", "load", None, 70.0, "SUCCESS", None, None, None),
    ],
    facts.gold_time_band_patterns: [
        ("Matutina (6-9)", "sedan", 2024, 6, 6.0, 1, False, False),
        ("Matutina (6-9)", "sedan", 24, 1, 1.0, 0, False, True),
        ("Matutina (6-9)", "moto", 2024, 1, 1.0, 1, False, False),
        ("Nocturno (21-6)", "sedan", 2024, 2, 2.0, 0, True, False),
    ],
    capacity.top_critical_hours: [
        (THURSDAY, 7, "sedan", 2024, 6, 1, "🔴 CRÍTICO - SOBREPASADO"),
        (THURSDAY, 7, "moto", 2024, 1, 1, "🔴 CRÍTICO - SOBREPASADO"),
        (THURSDAY, 7, "sedan", 24, 1, 0, "🟢 BAJO"),
        *[(SATURDAY, hour, "sedan", 2024, 1, 0, "🟢 BAJO") for hour in (1, 23)],
    ],
    capacity.peak_hours: [
        (7, "sedan", 2, 3.5, 6, 1),
        (7, "moto", 1, 1.0, 1, 1),
        *[(hour, "sedan", 1, 1.0, 1, 0) for hour in (1, 23)],
    ],
    capacity.critical_hours_recommendation: [(7, 2, 1.0, "moto, sedan")],
    capacity.expansion_by_period: [
        (False, False, "Período Lectivo Normal", 7, 2, 28.57),
        (False, True, "Período Vacacional", 1, 0, 0.0),
        (True, False, "Descanso Oficial", 2, 0, 0.0),
    ],
    capacity.hourly_congestion: [
        (7, 8, 1, 8.0, 1),
        (1, 1, 1, 1.0, 2),
        (23, 1, 1, 1.0, 3),
    ],
    calendar.hour_band_pattern: [
        (1, "Nocturno", 1, 1),
        (7, "Matutina (6-9)", 8, 1),
        (23, "Nocturno", 1, 1),
    ],
    calendar.weekday_occupancy: [
        ("Thursday", "sedan", 4, 2, 3.5, 7, 1),
        ("Thursday", "moto", 4, 1, 1.0, 1, 1),
        ("Saturday", "sedan", 6, 1, 2.0, 2, 0),
    ],
    calendar.holiday_vs_normal: [
        ("Descanso Oficial", 1, 2.0, 2, 0),
        ("Día Normal", 3, 2.67, 8, 2),
    ],
    calendar.vacation_vs_term: [
        ("Período Vacacional", 1, 1.0, 1, 0),
        ("Período Lectivo", 3, 3.0, 9, 2),
    ],
    calendar.weekday_vs_weekend: [
        ("Lunes a viernes", 1, 8, 8.0),
        ("Fin de semana", 1, 2, 2.0),
    ],
    calendar.yearly_trend: [
        (2024, "sedan", 2, 8, 4.0, 1),
        (2024, "moto", 1, 1, 1.0, 1),
        (24, "sedan", 1, 1, 1.0, 0),
    ],
    calendar.holiday_reduction: [(1, 1, 2.0, 8.0, 75.0)],
    calendar.traffic_rollup: [
        (period, *metrics)
        for period in ("2024-03", "2024", "TOTAL")
        for metrics in (
            ("sedan", 9, 1, 6, 2),
            ("moto", 1, 1, 1, 1),
            ("TOTAL", 10, 2, 6, 2),
        )
    ],
    vehicles.access_bar_distribution: [(1, 8, 2, 6.3, 66.67), (3, 1, 1, 23.0, 8.33)],
    vehicles.vehicle_traffic_share: [
        ("sedan", 9, 1, 90.0, 50.0),
        ("moto", 1, 1, 10.0, 50.0),
    ],
    vehicles.capacity_offenders: [
        ("sedan", 1, 10, 10.0, 90.0),
        ("moto", 1, 1, 100.0, 100.0),
        ("bici", 1, 2, 50.0, 100.0),
    ],
    vehicles.access_by_category: [
        ("Ligero", 10, 9, 1, 76.92),
        ("Sin categoría", 3, 1, 2, 23.08),
    ],
    vehicles.vehicle_summary_report: [
        ("sedan", 10, 9, 1, 90.0, THURSDAY, SATURDAY, 2, 9, 0, 1, 1, 1, 5.0, 10.0),
        ("moto", 1, 1, 0, 100.0, THURSDAY, THURSDAY, 1, 1, 0, 0, 0, 1, 1.0, 100.0),
        ("bici", 2, 0, 2, 0.0, None, None, 0, 2, 0, 0, 0, 1, None, 50.0),
    ],
    plates.unusual_hours: [
        (SATURDAY, hour, "AAA-111-A", "sedan", 1) for hour in (1, 23)
    ],
    plates.sticker_and_top_plate_share: [(10, 9, 10, 90.0, 100.0)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_datasets(
        tmp_path_factory.mktemp("example"),
        access_records=assign_missing_ids(ACCESSES),
        bronze_documents=make_document_rows([*map(as_json, ACCESSES), "{cut"]),
        access_corrections=[
            {"correction_id": 1, "bronce_id": bronce_id}
            for bronce_id in (99, 99, None, 1)
        ],
        bronze_deletions=[{"bronce_id": bronce_id} for bronce_id in (1, 1, 14, 98)],
        execution_log=TASK_ATTEMPTS,
        vehicle_catalog=[
            {
                "tipo_id": 1,
                "tipo_vehiculo": "sedan",
                "categoria_general": "Ligero",
                "es_activo": False,
            }
        ],
    )
    return run_concurrently(
        spark,
        {
            query: lambda query_fn=query: query_fn(spark, data_dir).collect()
            for query in EXPECTED_RESULTS
        },
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(results, query):
    assert sorted(repr(tuple(row)) for row in results[query]) == sorted(
        map(repr, EXPECTED_RESULTS[query])
    )
