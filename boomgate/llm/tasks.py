"""Helpers for running Python on executors: package distribution and size-bounded Arrow batching of text."""

import ctypes
import io
import sys
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import boomgate
from boomgate.storage.files import Location
from boomgate.storage.scratch import Scratch

# Intermediate arrays are tens of times larger than the input text, so this slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 50_000
# Each batch is copied several times, off-heap and in the Python worker. Spark's default size assumes small rows.
ARROW_BATCH_BYTES = 1792 << 10
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE_ARCHIVE = f"boomgate-{boomgate.__version__}.zip"
_ship_package_lock = Lock()

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that don't have it installed."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if any(name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles):
            return
        root = Path(boomgate.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(root.rglob("*.py")):
                archive.writestr(
                    source.relative_to(root.parent).as_posix(), source.read_bytes()
                )
        # In local mode, write the archive directly to the SparkFiles root directory.
        is_local = sc.master.partition("[")[0] == "local"
        folder = (
            f"file:{SparkFiles.getRootDirectory()}"
            if is_local
            else Scratch(spark).path("code")
        )
        Location(spark, f"{folder}/{PACKAGE_ARCHIVE}").write_bytes(buffer.getvalue())
        sc.addPyFile(f"{folder}/{PACKAGE_ARCHIVE}")


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors, and limit the Arrow batch size unless it is already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``slice_bytes`` of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + slice_bytes,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and allocators would retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_computed_columns(
    df: DataFrame,
    text: Column | str,
    func: Callable[[list[bytes]], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to batches of UTF-8 text. Other columns stay in the JVM."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield _to_record_batch(
                    func(texts[row_slice].to_pylist()), arrow_schema
                ).to_struct_array()
        _release_memory()

    result = compute_columns(to_utf8_bytes(text))
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], slice_bytes)
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches like ``slice_text_batches``, but also merge small ones so that only the last is undersized."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if len(batch) and sum(buffered.nbytes for buffered in buffer) > slice_bytes:
            *full_batches, remainder = slice_text_batches(
                [pa.concat_batches(buffer)], slice_bytes
            )
            buffer = [remainder]
            yield from full_batches
    if buffer:
        yield from slice_text_batches([pa.concat_batches(buffer)], slice_bytes)


def _values(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_pylist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as named tuples, with array values as NumPy arrays."""
    for batch in batches:
        yield from map(
            namedtuple("Row", batch.schema.names), *map(_values, batch.columns)
        )


def rows_to_column_batches(rows: Iterable[dict]) -> Iterator[Columns]:
    """Convert rows to columnar batches of about ``SLICE_BYTES`` array elements, bytes and characters each."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(
            len(value) if hasattr(value, "__len__") else 8 for value in row.values()
        )
        if size >= SLICE_BYTES:
            yield {name: [row[name] for row in buffer] for name in row}
            buffer, size = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[dict]],
    schema: str,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group to produce output rows. Groups must be of bounded size.

    ``applyInArrow`` sends one message per group; this streams sorted partitions, which is cheaper for many tiny groups.
    For a few large groups numbered from 0, set ``tasks`` to distribute them round-robin across that many partitions,
    which balances better than hash partitioning.
    """
    get_key = attrgetter(*keys)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return rows_to_column_batches(
            row
            for _, group in groupby(iter_rows(batches), get_key)
            for row in func(list(group))
        )

    partitioned = df.repartitionById(tasks, *keys) if tasks else df.repartition(*keys)
    return map_batches(partitioned.sortWithinPartitions(*keys), process_groups, schema)
