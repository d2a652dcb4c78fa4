"""A size-bounded Bloom filter for prefiltering rows before an exact join."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.storage.scratch import Scratch

# 16 MiB. With more keys than cells, the false positive rate rises gradually; there are never false negatives.
MAX_CELLS = 1 << 21
# A key's low bits select a 64-bit cell, and the 6-bit field at each of these offsets selects a bit in that cell.
BIT_FIELDS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hash keys."""

    cells: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        keys = keys.view(np.int64)
        cells = self.cells[keys & (len(self.cells) - 1)]
        indices = np.arange(len(keys))
        for offset in BIT_FIELDS:
            matches = np.flatnonzero((cells >> ((keys >> offset) & 63)) & 1 != 0)
            indices = indices[matches]
            cells = cells[matches]
            keys = keys[matches]
        return indices


def _compute_filter_size(keys_df: DataFrame) -> int:
    return min(MAX_CELLS, 1 << keys_df.count().bit_length())


def _key_bitmask(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, offset).bitwiseAND(63).cast("int") for offset in BIT_FIELDS
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _build_filter_cells(keys_df: DataFrame, size: int) -> DataFrame:
    key = F.col("key")
    return (
        keys_df.toDF("key")
        .groupBy(key.bitwiseAND(size - 1).alias("cell"))
        .agg(F.bit_or(_key_bitmask(key)).alias("bits"))
    )


def broadcast_filter(keys_df: DataFrame) -> Broadcast[BloomFilter]:
    """Build and broadcast a Bloom filter from a single-column DataFrame of hashes.

    Cells are computed on the executors, and at most ``MAX_CELLS`` are collected to the driver.
    """
    cells = np.zeros(_compute_filter_size(keys_df), np.int64)
    nonzero_cells = _build_filter_cells(keys_df, len(cells)).toArrow()
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(BloomFilter(cells))


class BloomFilterTable:
    """A Bloom filter materialized as a table of at most ``MAX_CELLS`` rows, for membership tests in the JVM."""

    def __init__(self, keys_df: DataFrame, scratch: Scratch):
        self._size = _compute_filter_size(keys_df)
        self._cells = scratch.materialize(
            _build_filter_cells(keys_df, self._size).toDF("_cell", "_bits")
        )

    def with_passes(self, rows: DataFrame, key: Column) -> DataFrame:
        """Add a ``passes`` column indicating whether the hash ``key`` may be in the filter. Requires no shuffle."""
        joined_df = rows.join(
            F.broadcast(self._cells),
            key.bitwiseAND(self._size - 1) == F.col("_cell"),
            "left",
        )
        missing_bits = _key_bitmask(key).bitwiseAND(F.bitwise_not("_bits"))
        return joined_df.withColumn("passes", missing_bits.eqNullSafe(0)).drop(
            "_cell", "_bits"
        )
