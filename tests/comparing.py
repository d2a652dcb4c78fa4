"""Helpers for comparing results as multisets of rows and running SQL statements in DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from boomgate.sources.datasets import DATASET_SCHEMAS


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, ignoring row and column order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(repr(sorted(row.items())) for row in table.to_pylist())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_counts = bag(actual)
    expected_counts = bag(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in rows.select(*columns).orderBy(*columns).collect()]


def list_parquet_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)
