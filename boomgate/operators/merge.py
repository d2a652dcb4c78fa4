"""Keyed merges as DataFrame operations, since Parquet tables have no MERGE statement."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _full_outer_join_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``old`` and ``new`` structs, null for a missing side. The join is null-safe."""
    left = old.select(F.struct("*").alias("old"))
    right = new.select(F.struct("*").alias("new"))
    return left.join(
        right,
        reduce(and_, [F.expr(f"old.`{name}` <=> new.`{name}`") for name in key]),
        "full",
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    *,
    keep: Sequence[str] = (),
    delete: Column | None = None,
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted. Keys must be unique on both sides.

    Matched rows retain their existing values for the ``keep`` columns. Updates that satisfy ``delete`` remove their key.
    """
    updates = updates.withColumn("_delete", F.lit(False) if delete is None else delete)

    def build_merge_expr(name: str) -> str:
        preferred, fallback = ("old", "new") if name in keep else ("new", "old")
        return f"IF({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"

    return (
        _full_outer_join_versions(target, updates, key)
        .filter("new._delete IS NOT TRUE")
        .selectExpr(*map(build_merge_expr, target.columns))
    )


def diff(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return changed rows with ``after``'s columns, the previous row as ``old`` and the change type as ``accion``."""
    value_cols = [name for name in after.columns if name not in key]
    return (
        _full_outer_join_versions(before.select(*after.columns), after, key)
        .filter("NOT (old <=> new)")
        .selectExpr(
            *[f"coalesce(new.`{name}`, old.`{name}`) AS `{name}`" for name in key],
            *[f"new.`{name}`" for name in value_cols],
            "old",
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS accion",
        )
    )


def absent(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``source`` rows whose key is not in ``target``, deduplicated by key, for an insert-only merge."""
    return source.dropDuplicates(list(key)).join(target, list(key), "left_anti")
