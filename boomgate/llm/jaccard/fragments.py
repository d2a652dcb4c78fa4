"""Vertical partitioning: count overlaps in each fragment of the global shingle ordering, then sum them per pair."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.jaccard.tiles import TILE
from boomgate.llm.tasks import map_groups

# Shingles per matrix multiplication. Bounds memory usage and keeps counts exact in float32.
PRODUCT_WIDTH = 2048
_PARTIAL_OVERLAP_SCHEMA = """anchor long, piece long, lane long, nodes array<long>, sizes array<long>, copies array<long>,
               n_hosts int, overlaps array<int>"""


@dataclass(frozen=True)
class TileEdges:
    """The similarity edges of one tile. ``left`` and ``right`` are indices into the sorted ``nodes`` array."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    overlaps: np.ndarray


def compute_fragment_boundaries(ranked_sets: DataFrame, n_fragments: int) -> list[int]:
    """Return rank boundaries that give each fragment roughly the same number of shingle occurrences."""
    if n_fragments == 1:
        return []
    quantiles = [i / n_fragments for i in range(1, n_fragments)]
    ranks = ranked_sets.select(F.explode("ranks").alias("rank"))
    return sorted(
        set(
            ranks.agg(F.percentile_approx("rank", quantiles, 20 * n_fragments)).first()[
                0
            ]
            or []
        )
    )


def segments(tiled_sets: DataFrame, boundaries: list[int]) -> DataFrame:
    """Split each set into one row per non-empty fragment, with its ``ranks`` and the rank counts before and after."""
    offset_exprs = [
        f"size(filter(ranks, rank -> rank < {boundary}L))" for boundary in boundaries
    ]
    with_bounds = tiled_sets.withColumn(
        "bounds", F.expr(f"array({', '.join(['0', *offset_exprs, 'size(ranks)'])})")
    )
    segments_sql = f"""inline(transform(filter(sequence(0, {len(boundaries)}), i -> bounds[i] < bounds[i + 1]), i -> struct(
        i AS fragment, bounds[i] AS before, size(ranks) - bounds[i + 1] AS after,
        slice(ranks, bounds[i] + 1, bounds[i + 1] - bounds[i]) AS ranks)))"""
    return with_bounds.selectExpr(
        *TILE, "node", "is_host", "n_shingles", "copies", segments_sql
    )


def _meets_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * np.int64(threshold.numerator + threshold.denominator)
        >= size_sums * threshold.numerator
    )


def _count_overlaps(ranks: list[np.ndarray], rows: slice, columns: slice) -> np.ndarray:
    """Return the matrix of intersection sizes between the row segments and the column segments."""
    segment_indices = np.repeat(
        np.arange(len(ranks)), [len(segment) for segment in ranks]
    )
    _, shingles, frequencies = np.unique(
        np.concatenate(ranks), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingles] > 1
    segment_indices = segment_indices[is_shared]
    shingles = (np.cumsum(frequencies > 1) - 1)[shingles[is_shared]]
    n_shared = np.sum(frequencies > 1)
    counts = np.zeros((len(ranks[rows]), len(ranks[columns])), np.int32)
    for start in range(0, n_shared, PRODUCT_WIDTH):
        in_chunk = (shingles >= start) & (shingles < start + PRODUCT_WIDTH)
        incidence_matrix = np.zeros(
            (len(ranks), min(PRODUCT_WIDTH, n_shared - start)), np.float32
        )
        incidence_matrix[segment_indices[in_chunk], shingles[in_chunk] - start] = 1
        counts += (incidence_matrix[rows] @ incidence_matrix[columns].T).astype(
            np.int32
        )
    return counts


def _tile_slices(lane: int, n_hosts: int) -> tuple[slice, slice]:
    """Return the row and column slices for a tile's overlap matrix, assuming host sets are sorted first."""
    return slice(n_hosts if lane else 0, None), slice(n_hosts)


def _count_fragment_overlaps(threshold: Fraction, group: list[tuple]) -> Iterator[dict]:
    """Yield a tile's partial overlaps for one fragment, pruning pairs whose upper bound is below the threshold."""
    if len(group) < 2:
        return
    group.sort(key=lambda segment: (not segment.is_host, segment.node))
    metadata = [
        (
            segment.node,
            segment.n_shingles,
            segment.copies,
            segment.before,
            segment.after,
        )
        for segment in group
    ]
    nodes, sizes, copies, before, after = np.array(metadata).T.copy()
    n_hosts = sum(segment.is_host for segment in group)
    rows, columns = _tile_slices(group[0].lane, n_hosts)
    overlaps = _count_overlaps([segment.ranks for segment in group], rows, columns)
    max_remaining_overlap = np.minimum.outer(
        before[rows], before[columns]
    ) + np.minimum.outer(after[rows], after[columns])
    overlaps *= _meets_threshold(
        overlaps + max_remaining_overlap,
        np.add.outer(sizes[rows], sizes[columns]),
        threshold,
    )
    overlaps = np.tril(overlaps, rows.start - 1)
    if overlaps.any():
        set_fields = {
            "nodes": nodes,
            "sizes": sizes,
            "copies": copies,
            "n_hosts": n_hosts,
        }
        yield {key: getattr(group[0], key) for key in TILE} | set_fields | {
            "overlaps": overlaps.ravel()
        }


def _sum_partial_overlaps(threshold: Fraction, partials: list[tuple]) -> TileEdges:
    nodes, first_indices = np.unique(
        np.concatenate([part.nodes for part in partials]), return_index=True
    )
    sizes = np.concatenate([part.sizes for part in partials])[first_indices]
    copies = np.concatenate([part.copies for part in partials])[first_indices]
    overlaps = np.zeros((len(nodes), len(nodes)), np.int32)
    for part in partials:
        indices, (rows, columns) = np.searchsorted(nodes, part.nodes), _tile_slices(
            part.lane, part.n_hosts
        )
        overlaps[indices[rows, None], indices[columns]] += part.overlaps.reshape(
            -1, part.n_hosts
        )
    left, right = np.nonzero(overlaps)
    is_similar = _meets_threshold(
        overlaps[left, right], sizes[left] + sizes[right], threshold
    )
    left, right = left[is_similar], right[is_similar]
    return TileEdges(nodes, sizes, copies, left, right, overlaps[left, right])


def join_segments(
    set_segments: DataFrame,
    threshold: Fraction,
    output_fn: Callable[[TileEdges], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Count overlaps independently per tile and fragment, sum per pair, and apply ``output_fn`` to each tile's edges."""
    partials = map_groups(
        set_segments,
        [*TILE, "fragment"],
        partial(_count_fragment_overlaps, threshold),
        _PARTIAL_OVERLAP_SCHEMA,
    )
    return map_groups(
        partials,
        TILE,
        lambda parts: output_fn(_sum_partial_overlaps(threshold, parts)),
        schema,
    )
