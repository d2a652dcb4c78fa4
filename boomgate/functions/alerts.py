"""Hourly alert levels, shared by the batch report and the alert stream."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert labels, and the exclusive thresholds for HIGH and MEDIUM in accesses per hour and vehicle type.
CRITICAL = "🔴 CRÍTICO - SOBREPASADO"
HIGH = "🟠 ALTO"
MEDIUM = "🟡 MEDIO"
LOW = "🟢 BAJO"
HIGH_TRAFFIC_THRESHOLD = 50
MEDIUM_TRAFFIC_THRESHOLD = 30


def alert_level(access_count: Column, over_capacity_count: Column) -> Column:
    """Return CRITICAL if there is any over-capacity event, otherwise a level based on the access count."""
    return (
        F.when(over_capacity_count > 0, CRITICAL)
        .when(access_count > HIGH_TRAFFIC_THRESHOLD, HIGH)
        .when(access_count > MEDIUM_TRAFFIC_THRESHOLD, MEDIUM)
        .otherwise(LOW)
    )
