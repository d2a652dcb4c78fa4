"""Registry of reports that can be run by name against a loaded warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from boomgate.models.occupancy import estimate_occupancy
from boomgate.operators import gold
from boomgate.reports import (
    approximate,
    calendar,
    capacity,
    lineage,
    plates,
    quality,
    runs,
    vehicles,
)
from boomgate.storage.warehouse import Warehouse


class Report:
    """A report function and its input table names, as accepted by ``Warehouse.read``, in parameter order."""

    def __init__(self, build: Callable[..., DataFrame], *tables: str):
        self.build = build
        self.tables = tables

    @property
    def purpose(self) -> str:
        return self.build.__doc__.splitlines()[0]

    def run(self, warehouse: Warehouse) -> DataFrame:
        return self.build(*map(warehouse.read, self.tables))


# The reports that analysts receive after every load.
STANDARD_PACK = {
    "validity_share": Report(quality.validity_share, "silver"),
    "error_breakdown": Report(quality.error_breakdown, "silver"),
    "sticker_log_validity": Report(quality.sticker_log_validity, "silver"),
    "latest_anomalies": Report(quality.latest_anomalies, "silver"),
    "top_plates": Report(plates.top_plates, "silver"),
    "unusual_hours": Report(plates.unusual_hours, "silver"),
    "access_bar_distribution": Report(vehicles.access_bar_distribution, "silver"),
    "vehicle_summary_report": Report(vehicles.vehicle_summary_report, "summary"),
    "capacity_offenders": Report(vehicles.capacity_offenders, "summary"),
    "top_critical_hours": Report(capacity.top_critical_hours, "hourly"),
    "peak_hours": Report(capacity.peak_hours, "hourly"),
    "critical_hours_report": Report(capacity.critical_hours_report, "hourly"),
    "critical_hours_recommendation": Report(
        capacity.critical_hours_recommendation, "hourly"
    ),
    "expansion_by_period": Report(capacity.expansion_by_period, "daily"),
    "weekday_occupancy": Report(calendar.weekday_occupancy, "daily"),
    "holiday_vs_normal": Report(calendar.holiday_vs_normal, "daily"),
    "vacation_vs_term": Report(calendar.vacation_vs_term, "daily"),
    "yearly_trend": Report(calendar.yearly_trend, "daily"),
    "daily_consolidated_report": Report(calendar.daily_consolidated_report, "daily"),
}

REPORTS = {
    **STANDARD_PACK,
    "layer_counts": Report(
        lineage.layer_counts, "bronze", "silver", "hourly", "daily", "summary"
    ),
    "bronze_load_check": Report(lineage.loads_by_date, "bronze"),
    "bronze_schema_drift": Report(lineage.schema_drift, "bronze"),
    "lineage_by_source_file": Report(lineage.by_source_file, "bronze", "silver"),
    "load_delays": Report(lineage.load_delays, "records"),
    "unclear_flag_values": Report(quality.unclear_flag_values, "records"),
    "validation_summary": Report(quality.validation_summary, "silver"),
    "duplicate_total": Report(quality.duplicate_total, "silver"),
    "calendar_flag_conflicts": Report(quality.calendar_flag_conflicts, "silver"),
    "dq_constraint_report": Report(quality.constraint_report, "silver", "catalog"),
    "gold_key_violations": Report(quality.gold_key_violations, "hourly", "daily"),
    "recent_task_runs": Report(runs.recent_task_runs, "run_log"),
    "task_reliability": Report(runs.task_reliability, "run_log"),
    "top_hours_status": Report(capacity.top_hours_status, "hourly"),
    "critical_only_top": Report(capacity.critical_only_top, "hourly"),
    "hourly_congestion": Report(capacity.hourly_congestion, "hourly"),
    "overcapacity_episodes": Report(capacity.overcapacity_episodes, "hourly"),
    "hourly_outliers": Report(capacity.hourly_outliers, "silver"),
    "lot_occupancy_estimate": Report(estimate_occupancy, "silver"),
    "hourly_listing": Report(calendar.hourly_listing, "hourly"),
    "daily_listing": Report(calendar.daily_listing, "daily"),
    "hour_band_pattern": Report(calendar.hour_band_pattern, "silver"),
    "weekday_vs_weekend": Report(calendar.weekday_vs_weekend, "daily"),
    "holiday_reduction": Report(calendar.holiday_reduction, "daily"),
    "executive_daily": Report(calendar.executive_daily, "daily"),
    "traffic_rollup": Report(calendar.traffic_rollup, "silver"),
    "vehicle_summary_short": Report(vehicles.vehicle_summary_short, "summary"),
    "problem_vehicle_types": Report(vehicles.problem_vehicle_types, "summary"),
    "vehicle_traffic_share": Report(vehicles.vehicle_traffic_share, "silver"),
    "access_by_category": Report(vehicles.access_by_category, "silver", "catalog"),
    "daily_bar_breakdown": Report(gold.daily_barrier_breakdown, "silver"),
    "sticker_and_top_plate_share": Report(plates.sticker_and_top_plate_share, "silver"),
    "plate_return_gaps": Report(plates.return_gaps, "silver"),
    "plate_variant_groups": Report(plates.variant_groups, "silver"),
    "approx_frequent_plates": Report(approximate.frequent_plates, "silver"),
    "approx_occupancy_thresholds": Report(approximate.occupancy_thresholds, "hourly"),
}
