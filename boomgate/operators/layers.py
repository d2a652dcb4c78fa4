"""A container for the silver and gold tables, for reports that may need any of them."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from boomgate.operators import gold


class Layers(NamedTuple):
    silver: DataFrame
    hourly: DataFrame
    daily: DataFrame
    summary: DataFrame
    bands: DataFrame

    @classmethod
    def derived_from(cls, silver: DataFrame) -> "Layers":
        """Derive the gold tables lazily from ``silver``, without materializing them."""
        hourly = gold.hourly_access(silver)
        return cls(
            silver,
            hourly,
            gold.daily_occupancy(hourly),
            gold.vehicle_summary(silver),
            gold.time_band_patterns(hourly),
        )
