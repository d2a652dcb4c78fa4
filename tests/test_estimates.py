"""Tests that compare sketches with exact results and evaluate models on held-out access records."""

from datetime import datetime, timedelta
from math import log
from statistics import NormalDist

import numpy as np
import pytest

from boomgate.models import occupancy
from boomgate.plans import calendar, capacity, plates, predictions
from boomgate.plans.layer_sql import RECORD_LAYER_CTES, band, strip
from boomgate.reports import approximate
from tests.building import access, assign_missing_ids, silver, write_datasets
from tests.comparing import run_duckdb_sql, collect_sorted_tuples


@pytest.fixture(params=["data_dir", "large_data_dir"])
def any_size(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder_of(tmp_path_factory):
    return lambda accesses: write_datasets(
        tmp_path_factory.mktemp("input"), access_records=assign_missing_ids(accesses)
    )


def table(df):
    return df.toArrow().to_pandas()


def test_approx_distinct_plates_are_within_five_percent(spark, any_size):
    exact_pdf = run_duckdb_sql(calendar.TRAFFIC_ROLLUP_SQL, any_size).to_pandas()
    merged_pdf = exact_pdf.merge(
        table(plates.approx_distinct_plates(spark, any_size)), how="outer"
    )
    assert len(merged_pdf) == len(exact_pdf)
    assert (
        abs(merged_pdf.placas_estimadas - merged_pdf.placas_unicas)
        <= np.maximum(0.05 * merged_pdf.placas_unicas, 2)
    ).all()


def test_sketches_from_separate_loads_are_mergeable(spark):
    loads = [["AB-1", "ab-1", "AB-1 ", "CD-2", None], ["AB-1", "EF-3"]]
    first_df, second_df = (
        approximate.plate_sketches(silver(spark, [access(placa=p) for p in load]))
        for load in loads
    )
    estimates = collect_sorted_tuples(
        approximate.estimate_distinct_plates(first_df.union(second_df)),
        "total_accesos",
        "placas_estimadas",
    )
    assert estimates == [(6, 5)] * 6


@pytest.mark.parametrize("folder", ["awkward_dir", "large_data_dir"])
def test_threshold_rank_error_is_within_one_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    hourly_pdf = run_duckdb_sql(f"{RECORD_LAYER_CTES} FROM hourly", folder).to_pandas()
    groups = {
        "TOTAL": hourly_pdf.total_accesos,
        **dict(list(hourly_pdf.groupby("tipo_vehiculo").total_accesos)),
    }
    rows = capacity.approx_occupancy_thresholds(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (vehicle_type, percentile) for vehicle_type in groups for percentile in (50, 75)
    )
    for vehicle_type, percentile, group_size, threshold in rows:
        assert group_size == len(groups[vehicle_type]) and threshold in set(
            groups[vehicle_type]
        )
        assert (groups[vehicle_type] < threshold).mean() <= percentile / 100 + 0.01
        assert (groups[vehicle_type] <= threshold).mean() >= percentile / 100 - 0.01


def test_overcapacity_model_meets_minimum_holdout_auc(spark, any_size):
    scored_pdf = table(predictions.overcapacity_model(spark, any_size))
    holdout_pdf = run_duckdb_sql(
        f"{RECORD_LAYER_CTES} FROM silver WHERE is_valid AND year(ts) >= 2025", any_size
    ).to_pandas()
    is_positive = scored_pdf.capacidad_sobrepasada
    num_positives = scored_pdf.capacidad_sobrepasada.sum()
    auc = (
        scored_pdf.probabilidad.rank()[is_positive].mean() - (num_positives + 1) / 2
    ) / (~is_positive).sum()

    assert sorted(scored_pdf.bronce_id) == sorted(holdout_pdf.bronce_id)
    assert scored_pdf.probabilidad.between(0, 1).all()
    assert auc >= 0.7


def test_scores_avoid_label_leakage_and_handle_unseen_categories(spark, folder_of):
    history = [
        access(hora="07:00:00", capacidad_sobrepasada="sí"),
        access(hora="20:00:00"),
    ] * 20
    holdout = [
        access("2025-03-06 07:00:00", capacidad_sobrepasada=flag)
        for flag in ("sí", "no")
    ]
    holdout += [
        access("2025-03-06 20:00:00"),
        access("2025-03-09 03:00:00", barra_acceso=None, tipo_vehiculo="suv"),
    ]
    scores = collect_sorted_tuples(
        predictions.overcapacity_model(spark, folder_of(history + holdout)),
        "bronce_id",
        "probabilidad",
    )
    flagged, unflagged, evening, unseen = (probability for _, probability in scores)
    assert flagged == unflagged > unseen > evening


@pytest.mark.parametrize(
    "history", [[], [access()], [access(capacidad_sobrepasada="sí")]]
)
def test_models_handle_insufficient_training_data(spark, folder_of, history):
    input_dir = folder_of([*history, access("2025-03-06 07:00:00")])
    assert (
        0 <= predictions.overcapacity_model(spark, input_dir).first().probabilidad <= 1
    )
    assert predictions.daily_demand_forecast(
        spark, input_dir
    ).first().pronostico == pytest.approx(len(history))


def test_forecast_beats_mean_baseline_on_holdout_dates(spark, any_size):
    mean_sql = f"{RECORD_LAYER_CTES} SELECT count(*) / count(DISTINCT ts::DATE) FROM silver WHERE is_valid AND year(ts) < 2025"
    forecast_pdf = table(predictions.daily_demand_forecast(spark, any_size))
    baseline_mae = abs(
        forecast_pdf.total_accesos - run_duckdb_sql(mean_sql, any_size)[0][0].as_py()
    ).mean()
    assert (
        np.isfinite(forecast_pdf.pronostico).all()
        and (forecast_pdf.pronostico >= 0).all()
    )
    assert (
        abs(forecast_pdf.total_accesos - forecast_pdf.pronostico).mean()
        <= 0.8 * baseline_mae
    )


def test_forecast_learns_weekly_seasonality_and_ignores_holdout_totals(
    spark, folder_of
):
    dates = [datetime(2024, 11, 4, 8) + timedelta(days=offset) for offset in range(56)]
    history = [
        access(str(day)) for day in dates for _ in range(3 if day.weekday() > 4 else 20)
    ]

    def run_forecast(holdout_daily_total):
        holdout = [
            access("2025-01-05 08:00:00"),
            access("2025-01-06 08:00:00"),
        ] * holdout_daily_total
        forecast_df = predictions.daily_demand_forecast(
            spark, folder_of(history + holdout)
        )
        return [
            value
            for _, value in collect_sorted_tuples(forecast_df, "fecha", "pronostico")
        ]

    low_traffic_forecast = run_forecast(1)
    assert low_traffic_forecast == pytest.approx([3, 20], rel=0.02)
    assert run_forecast(500) == pytest.approx(low_traffic_forecast, rel=1e-9)


def test_segments_are_compact_and_plates_map_to_nearest_centroid(spark, large_data_dir):
    visits_sql = f"{RECORD_LAYER_CTES} SELECT upper({strip('placa')}) AS plate, {band('hour(ts)')} AS band FROM silver"
    counts_pdf = (
        run_duckdb_sql(f"{visits_sql} WHERE is_valid", large_data_dir)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 10]
    actual_pdf = table(
        predictions.plate_usage_segments(spark, large_data_dir)
    ).set_index("placa_norm")
    assert (
        actual_pdf.total_accesos.to_dict() == counts_pdf.sum(axis=1).to_dict()
        and actual_pdf.segmento.between(0, 4).all()
    )

    profiles_pdf = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)
    segments = profiles_pdf.groupby(actual_pdf.segmento)
    assigned_sq_dist = ((profiles_pdf - segments.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = np.min(
        [
            ((profiles_pdf - centroid) ** 2).sum(axis=1)
            for _, centroid in segments.mean().iterrows()
        ],
        axis=0,
    )
    assert (
        assigned_sq_dist.sum()
        <= 0.3 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98


def test_equal_profiles_share_a_segment(spark, folder_of):
    usage_by_plate = {
        "AM-1": ("07", 10),
        " am-2": ("08", 30),
        "PM-1": ("22", 10),
        "RARE-1": ("07", 9),
    }
    accesses = [
        access(placa=plate, hora=f"{hour}:00:00")
        for plate, (hour, n) in usage_by_plate.items()
        for _ in range(n)
    ]
    actual = dict(
        collect_sorted_tuples(
            predictions.plate_usage_segments(spark, folder_of(accesses)),
            "placa_norm",
            "segmento",
        )
    )
    assert (
        set(actual) == {"AM-1", "AM-2", "PM-1"}
        and actual["AM-1"] == actual["AM-2"] != actual["PM-1"]
    )


def test_vehicle_type_imputation_meets_minimum_holdout_accuracy(spark, any_size):
    imputed_pdf = table(predictions.vehicle_type_imputation(spark, any_size))
    holdout_pdf = imputed_pdf[imputed_pdf.conjunto == "prueba"]
    assert imputed_pdf.bronce_id.is_unique and imputed_pdf.tipo_sugerido.notna().all()
    assert (holdout_pdf.tipo_sugerido == holdout_pdf.tipo_vehiculo).mean() >= 0.8


def test_vehicle_type_imputation_uses_plate_history_without_label_leakage(
    spark, folder_of
):
    history = [
        access(tipo_vehiculo="moto"),
        *[access(placa="BB-2", tipo_vehiculo="suv")] * 2,
    ]
    new_accesses = [
        access(placa="aaa111a", tipo_vehiculo=None),
        access(tipo_vehiculo="carga", raw_loaded_at=datetime(2025, 1, 1)),
        access(placa=None, tipo_vehiculo=""),
        access(tipo_vehiculo="bici", raw_loaded_at=datetime(2025, 1, 1)),
    ]
    imputed_df = predictions.vehicle_type_imputation(
        spark, folder_of(history + new_accesses)
    )
    assert collect_sorted_tuples(
        imputed_df, "bronce_id", "conjunto", "tipo_sugerido"
    ) == [
        (4, "faltante", "moto"),
        (5, "prueba", "moto"),
        (6, "faltante", "suv"),
    ]


def test_occupancy_sums_overlapping_stays_and_estimates_capacity(spark):
    start = datetime(2024, 3, 4, 22)
    arrivals_by_hour = {0: 10, 1: 30, 2: 2, 48: 12, 49: 8, 96: 35}
    overcapacity_hours = {1, 96}
    accesses = [
        access(
            str(start + timedelta(hours=hour)),
            foto=f"{n}.jpg",
            capacidad_sobrepasada=str(int(hour in overcapacity_hours)),
        )
        for hour, num_arrivals in arrivals_by_hour.items()
        for n in range(num_arrivals)
    ]
    misread_duplicates = [record | {"placa": "MISREAD-1"} for record in accesses[:5]]
    occupancy_df = occupancy.estimate_occupancy(
        silver(spark, [*accesses, *accesses[:9], *misread_duplicates, access(hora="")])
    )

    survival_curve, parked_counts = occupancy.compute_survival_curve(
        3.0, 0.6
    ), np.zeros(200)
    for hour, num_arrivals in arrivals_by_hour.items():
        parked_counts[hour : hour + len(survival_curve)] += num_arrivals * np.array(
            survival_curve
        )
    parked_counts = [int(value + 0.5) for value in parked_counts]
    expected = {
        start + timedelta(hours=hour): value
        for hour, value in enumerate(parked_counts)
        if value
    }
    assert (
        dict(collect_sorted_tuples(occupancy_df, "inicio", "vehiculos_estimados"))
        == expected
    )

    def count_misclassified_hours(threshold):
        return sum(
            (parked_counts[hour] > threshold) != (hour in overcapacity_hours)
            for hour in arrivals_by_hour
        )

    [(estimated_capacity, extra_spaces)] = set(
        collect_sorted_tuples(
            occupancy_df, "capacidad_estimada", "espacios_adicionales"
        )
    )
    assert count_misclassified_hours(estimated_capacity) == min(
        map(count_misclassified_hours, range(100))
    )
    assert estimated_capacity + extra_spaces == max(
        parked_counts[hour] for hour in overcapacity_hours
    )
    event_shortfalls = sorted(
        parked_counts[hour] - estimated_capacity
        for hour in overcapacity_hours
        for _ in range(arrivals_by_hour[hour])
    )
    metrics = occupancy_df.select(
        "espacios_para_50", "espacios_para_99", "porcentaje_horas_mal_juzgadas"
    ).first()
    assert metrics == (
        event_shortfalls[32],
        event_shortfalls[-1],
        100 * count_misclassified_hours(estimated_capacity) / len(arrivals_by_hour),
    )


@pytest.mark.parametrize("median_stay", [0.2, 3, 24])
def test_survival_curve_truncation_error_is_negligible(median_stay):
    survival_curve = occupancy.compute_survival_curve(median_stay, 0.6)
    assert (
        1 - NormalDist(log(median_stay), 0.6).cdf(log(len(survival_curve) + 0.5)) < 5e-7
    )


def test_fit_raises_on_non_convergence(spark, data_dir, monkeypatch):
    monkeypatch.setattr("boomgate.models.demand.MAX_FITS", 2)
    monkeypatch.setattr("boomgate.models.segments.MAX_ITERATIONS", 1)
    for query in (predictions.daily_demand_forecast, predictions.plate_usage_segments):
        with pytest.raises(RuntimeError, match="did not settle"):
            query(spark, data_dir)
