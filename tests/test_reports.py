"""Test gold tables and reports against hand-computed or brute-force results, and verify their exports."""

import csv
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import count

import pytest

from boomgate.jobs.export import export_executive_summary, export_report_pack
from boomgate.jobs.load import load
from boomgate.jobs.transform import overwrite_silver
from boomgate.operators import gold, views
from boomgate.plans import calendar as calendar_queries
from boomgate.plans import capacity as capacity_queries
from boomgate.plans import inputs
from boomgate.plans import plates as plate_queries
from boomgate.plans import quality as quality_queries
from boomgate.plans import vehicles as vehicle_queries
from boomgate.reports import capacity, plates
from boomgate.reports.registry import REPORTS
from boomgate.storage.warehouse import Warehouse
from tests.building import access, silver
from tests.comparing import assert_same_rows, run_duckdb_sql, collect_sorted_tuples


def make_hourly_traffic_df(spark, hourly_counts, critical=()):
    """Build a silver DataFrame with the given access count per hour, flagging ``critical`` hours as over capacity."""
    flags = defaultdict(lambda: "no", dict.fromkeys(critical, "sí"))
    return silver(
        spark,
        [
            access(str(ts), capacidad_sobrepasada=flags[ts])
            for ts, n in hourly_counts.items()
            for _ in range(n)
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    overwrite_silver(warehouse, inputs.records(spark, awkward_dir))
    load(warehouse)
    return warehouse


def test_daily_average_excludes_empty_hours_and_peak_ties_use_earliest_hour(spark):
    hourly_counts = {
        datetime(2024, 3, 9, hour): n for hour, n in {23: 3, 5: 3, 0: 1}.items()
    }
    daily_df = views.daily_consolidated(
        gold.daily_occupancy(
            gold.hourly_access(make_hourly_traffic_df(spark, hourly_counts))
        )
    )
    columns = (
        "total_accesos",
        "promedio_accesos_hora",
        "pico_hora",
        "pico_valor",
        "dia_semana",
        "dia_semana_num",
    )
    assert collect_sorted_tuples(daily_df, *columns) == [(7, 2.33, 5, 3, "Saturday", 6)]


def test_barriers_are_listed_in_numeric_order(spark):
    accesses = [access(barra_acceso=barrier) for barrier in ("12", "2", "02", None)]
    result_df = gold.daily_barrier_breakdown(
        silver(spark, [*accesses, access(tipo_vehiculo="moto", barra_acceso="x")])
    )
    assert collect_sorted_tuples(
        result_df, "total_accesos", "accesos_por_barra_acceso"
    ) == [(1, "{}"), (4, '{"2":2,"12":1}')]


def test_critical_hours_are_classified_relative_to_all_hours(spark):
    hourly_counts = {datetime(2024, 3, 7, n): n for n in range(1, 9)}
    hourly_df = gold.hourly_access(
        make_hourly_traffic_df(spark, hourly_counts, critical=list(hourly_counts)[3:7])
    )
    actual = collect_sorted_tuples(
        views.critical_hours(hourly_df), "total_accesos", "nivel_ocupacion"
    )
    assert actual == [(4, "Bajo"), (5, "Medio"), (6, "Medio"), (7, "Alto")]


@pytest.mark.parametrize("block_hours", [1, 5, capacity.EPISODE_BLOCK_HOURS])
def test_episodes_span_day_year_and_block_boundaries(spark, block_hours):
    rng, hour = random.Random(3), timedelta(hours=1)
    hours = [
        datetime(2024, 12, 28) + hour * offset
        for offset in range(200)
        if rng.random() < 0.95
    ]
    critical = [ts for ts in hours if rng.random() < 0.85]
    episodes = []
    for ts in critical:
        start = episodes.pop()[0] if episodes and episodes[-1][1] == ts else ts
        episodes.append((start, ts + hour))

    hourly_df = gold.hourly_access(
        make_hourly_traffic_df(spark, dict.fromkeys(hours, 1), critical)
    )
    actual = collect_sorted_tuples(
        capacity.overcapacity_episodes(hourly_df, block_hours),
        "inicio",
        "fin",
        "horas",
        "eventos_criticos",
    )
    assert actual == [
        (start, end, (end - start) // hour, (end - start) // hour)
        for start, end in episodes
    ]


def test_outliers_match_iterative_sigma_clipping(spark):
    rng = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(140)]
    hourly_counts = {
        datetime(*day.timetuple()[:3], hour): rng.randint(1, 3)
        for day in days
        for hour in (7, 13)
    }
    hourly_counts |= {
        datetime(2024, 1, day, 7): n
        for day, n in {1: 900, 2: 150, 3: 30, 4: 8, 6: 60, 7: 9}.items()
    }
    # With nine equal counts, a larger tenth count is exactly three standard deviations above the mean.
    hourly_counts |= {
        datetime(2024, 1, day, 20): 50 if day == 1 else 1
        for day in (1, 2, 3, 4, 5, 8, 9, 10, 11, 12)
    }

    def is_outlier(ts, remaining):
        peers = [
            n
            for other, n in remaining.items()
            if (other.hour, other.weekday() > 4) == (ts.hour, ts.weekday() > 4)
        ]
        mean = Fraction(sum(peers), len(peers))
        deviation = remaining[ts] - mean
        return deviation > 0 and deviation**2 > 9 * sum(
            (n - mean) ** 2 for n in peers
        ) / len(peers)

    expected, remaining = [], dict(hourly_counts)
    for iteration in count(1):
        if not (outliers := [ts for ts in remaining if is_outlier(ts, remaining)]):
            break
        expected += [(ts, remaining.pop(ts), iteration) for ts in outliers]

    assert iteration > 4 and datetime(2024, 1, 1, 20) in remaining
    result_df = capacity.hourly_outliers(make_hourly_traffic_df(spark, hourly_counts))
    assert collect_sorted_tuples(
        result_df, "inicio", "total_accesos", "ronda"
    ) == sorted(expected)


def test_top_plates_use_vehicle_type_of_first_record_even_if_invalid(spark):
    accesses = [
        access(tipo_vehiculo=None),
        access(),
        access(),
        access(placa="ZZ-1"),
        access(placa="BB-1"),
    ]
    result_df = plates.top_plates(silver(spark, accesses), limit=2).select(
        "placa", "total_accesos", "tipo_vehiculo"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("AAA-111-A", 2, None),
        ("BB-1", 1, "sedan"),
    ]


def test_return_gaps_ignore_duplicates_case_and_daylight_saving(spark):
    timestamps = ["2021-04-04 01:00:00", "2021-04-04 01:00:00", "2021-04-04 04:00:00"]
    accesses = [
        *map(access, timestamps),
        access("2021-04-04 04:00:01", placa=" aaa-111-a"),
        access(placa="ONCE-1"),
    ]
    columns = ("visitas", "intervalo_minimo", "intervalo_mediano", "intervalo_maximo")
    assert collect_sorted_tuples(
        plates.return_gaps(silver(spark, accesses)), *columns
    ) == [
        (1, None, None, None),
        (3, 1, 5400.5, 10800),
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_registered_reports_run_on_loaded_warehouse(loaded, name):
    assert REPORTS[name].run(loaded).toArrow().column_names and REPORTS[name].purpose


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("error_breakdown", "cantidad", True),
        ("sticker_log_validity", "cantidad", True),
        ("vehicle_summary_short", "total_accesos", True),
        ("problem_vehicle_types", "capacidad_sobrepasada_events", True),
        ("access_bar_distribution", "total_accesos", True),
        ("expansion_by_period", "eventos_criticos", True),
        ("yearly_trend", "anio", True),
        ("daily_listing", "fecha", True),
        ("hourly_listing", "fecha", False),
        ("weekday_occupancy", "orden", False),
        ("hour_band_pattern", "hora", False),
    ],
)
def test_reports_have_expected_sort_order(loaded, name, column, descending):
    values = [row[column] for row in REPORTS[name].run(loaded).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=descending)


def test_exported_reports_round_trip_and_overwrite_previous_export(
    spark, loaded, awkward_dir, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "top_plates"))
    exported = export_report_pack(loaded, str(tmp_path))

    modules = (
        calendar_queries,
        capacity_queries,
        plate_queries,
        quality_queries,
        vehicle_queries,
    )
    statements = {
        name: value for module in modules for name, value in vars(module).items()
    }
    assert len(exported) == 19
    for name, report_df in exported.items():
        assert_same_rows(
            report_df, run_duckdb_sql(statements[f"{name.upper()}_SQL"], awkward_dir)
        )


def test_executive_summary_is_single_csv_sorted_by_date_descending(loaded, tmp_path):
    for _ in range(2):
        export_executive_summary(loaded.read("daily"), str(tmp_path))
    [csv_path] = (tmp_path / "executive_daily").glob("*.csv")
    dates = [row["fecha"] for row in csv.DictReader(csv_path.read_text().splitlines())]
    assert len(dates) > 1 and dates == sorted(set(dates), reverse=True)
