"""Weekdays, time bands and wall-clock arithmetic.

Access timestamps are timezone-naive. ``date_trunc`` and ``unix_timestamp`` are avoided because they
convert through the session time zone, which shifts values near a daylight saving transition.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time bands as (start hour, exclusive end hour, label). All other hours fall in the night band.
DAY_BANDS = (
    (6, 9, "Matutina (6-9)"),
    (9, 12, "Mañana (9-12)"),
    (12, 15, "Mediodía (12-15)"),
    (15, 18, "Tarde (15-18)"),
    (18, 21, "Atardecer (18-21)"),
)
NIGHT_BAND = "Nocturno (21-6)"
BAND_LABELS = (*(label for _, _, label in DAY_BANDS), NIGHT_BAND)

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def wall_clock(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name of a date."""
    return F.elt(F.weekday(date) + 1, *map(F.lit, WEEKDAYS))


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= WEEKDAYS.index("Saturday")


def time_band(
    hour: Column,
    bands: Sequence[tuple[int, int, str]] = DAY_BANDS,
    night: str = NIGHT_BAND,
) -> Column:
    """Return the time band label for an hour of day. Null or unmatched hours default to ``night``."""
    return F.coalesce(
        *[F.when(hour.between(start, end - 1), label) for start, end, label in bands],
        F.lit(night)
    )


def epoch_hour(date: Column | str, hour: Column | str) -> Column:
    """Return the wall-clock hours since 1970-01-01, treating every day as 24 hours."""
    return F.try_add(F.unix_date(date) * 24, hour)


def clock_hour(ts: Column | str) -> Column:
    """Return the ``epoch_hour`` of a timestamp."""
    return epoch_hour(F.to_date(ts), F.hour(ts))


def epoch_hour_to_timestamp(hours_since_epoch: Column | str) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_add("HOUR", hours_since_epoch, wall_clock(_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in whole seconds."""
    return (end - start).cast("bigint")
