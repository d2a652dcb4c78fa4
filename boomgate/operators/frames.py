"""DataFrame helpers shared by operators and reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_with_label(
    label_col: str, dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames by name, with each one's key in a leading ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_their_{name}" for name in keys}
    condition = " AND ".join(
        f"`{left_key}` <=> `{right_key}`"
        for left_key, right_key in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def single_partition_sum(column: str) -> Column:
    """Sum ``column`` over an unpartitioned window. This runs in one task, so use it only on small, bounded results."""
    return F.sum(column).over(Window.partitionBy())
