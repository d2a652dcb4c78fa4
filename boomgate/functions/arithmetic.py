"""Ratios of counts with exact rounding.

Rounding after floating-point division can round ties incorrectly (1.005 has no exact double), and
the result of a floating-point average depends on partitioning. Integer arithmetic avoids both problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_integral_decimal(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(30,0)")


def ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 2
) -> Column:
    """Divide two integers, rounding half away from zero. Return null unless the denominator is positive."""
    dividend = _to_integral_decimal(numerator)
    divisor = _to_integral_decimal(denominator)
    scale_factor = 10**digits
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return (
        F.call_function(
            "div",
            dividend * (2 * scale_factor) + rounding_offset,
            F.when(divisor > 0, divisor * 2),
        )
        / scale_factor
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null unless ``total`` is positive."""
    return ratio(_to_integral_decimal(part) * 100, total)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, for sums and percentages over empty input."""
    return F.coalesce(value, F.lit(0))
