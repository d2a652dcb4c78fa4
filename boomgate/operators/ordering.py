"""Skew-safe row numbers, lead values and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.storage.scratch import Scratch


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``position`` (1-based), ``group_size`` and ``following``, the next row's first ``order_by`` value.

    Equivalent to ``row_number``, ``count`` and ``lead`` over a window, except that large groups are split into
    evenly sized range partitions. Each is numbered independently; only one summary row per partition is shuffled
    to a single task to compute the offsets. ``keys`` and ``order_by`` must be non-null and together identify a row.
    The result reads a materialized copy of ``df``, kept in ``scratch`` if given or until the application ends.
    """
    # Range boundaries are sampled, so materialize the partition assignment before reading it twice.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = (scratch or Scratch(df.sparkSession)).materialize(partitioned)
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.count("*").alias("_rows"), F.min(order_by[0]).alias("_first"))
        .select(
            *keys,
            "_range",
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("_before"),
            (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_elsewhere"),
            F.lead("_first").over(offset_window).alias("_next"),
        )
        .filter("_elsewhere > 0")
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitioned.join(offsets, [*keys, "_range"], "left").select(
        *df.columns,
        (F.row_number().over(range_window) + F.zeroifnull("_before")).alias("position"),
        (F.count("*").over(full_range_window) + F.zeroifnull("_elsewhere")).alias(
            "group_size"
        ),
        F.coalesce(F.lead(order_by[0]).over(range_window), "_next").alias("following"),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, *, row_id: str
) -> DataFrame:
    """Compute the exact ``median`` of the non-null values of ``column`` in each group.

    Spark's built-in median holds all distinct values of a group in one task; this uses a distributed sort instead.
    """
    ranked = with_sequence_columns(
        df.select(*keys, column, row_id).filter(F.isnotnull(column)),
        keys,
        [column, row_id],
    )
    middle_rows = ranked.filter(
        "position IN ((group_size + 1) DIV 2, (group_size + 2) DIV 2)"
    )
    return middle_rows.groupBy(*keys).agg(F.avg(column).cast("double").alias("median"))
