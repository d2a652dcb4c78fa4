"""Detect benchmark passages in documents with a prefix-filtered set containment join.

Each passage is represented as a set of word shingles, ordered by ascending corpus frequency. A document window that
meets the containment threshold must contain one of the rarest shingles (the prefix), so only those are joined.
Length and positional filters prune the candidates, and the rest are verified against the words of every
passage-sized window around them.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; null texts have no words. The
corpus is scanned twice and never shuffled. The benchmark can be any size, since only bounded-size Bloom filters are
broadcast. Rows with duplicate or null ids are each evaluated on their own text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.llm.bitfilter import BloomFilter, broadcast_filter
from boomgate.llm.removal import drop_rows_by_key
from boomgate.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    slice_text_batches,
    to_utf8_bytes,
)
from boomgate.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts
from boomgate.operators.skew import salted_join
from boomgate.storage.scratch import Scratch, materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated when benchmark windows cover at least 1/N of its words, where N is this value.
CONTAMINATION_THRESHOLD_DENOMINATOR = 20

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PROBE_SCHEMA = "n_words long, probes array<struct<shingle long, place long, support long, context string, context_at long>>"


@dataclass(frozen=True)
class ContainmentResult:
    # One row per input row: doc_id, text_hash, n_words, row (a unique row id).
    documents: DataFrame
    # One row per text, passage and window: doc_id, text_hash, n_words, passage, start, stop, containment, verbatim.
    matches: DataFrame


def _extract_passages(window_words: int | None, texts: list[bytes]) -> Columns:
    passages = []
    for text in texts:
        words = text.translate(ALPHANUMERIC_LOWER_TABLE).split()
        size = min(window_words or len(words), len(words))
        starts = range(len(words) - size + 1) if words else ()
        passages.append(
            [
                b" ".join(words[start : start + size]).decode(errors="replace")
                for start in starts
            ]
        )
    return {"passages": passages}


def item_passages(
    benchmark: DataFrame, window_words: int | None = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct ``item_id`` and ``passage`` pairs from a sliding window of ``window_words`` words.

    An item is a single passage if it is shorter than the window or ``window_words`` is None. Items without words
    produce no rows.
    """
    with_passages = with_computed_columns(
        benchmark,
        "text",
        partial(_extract_passages, window_words),
        "passages array<string>",
    )
    return with_passages.select(
        "item_id", F.explode("passages").alias("passage")
    ).distinct()


def _shingle_passages(width: int, texts: list[bytes]) -> Columns:
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TABLE)
    shingles = [shingle_set.view(np.int64) for shingle_set in words.shingle_sets(width)]
    return {
        "length": words.counts,
        "width": np.minimum(words.counts, width),
        "shingles": shingles,
    }


def _find_candidate_shingles(
    words: TokenizedTexts, width: int, known: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of shingles that may occur in a passage, according to the Bloom filter."""
    hashes, is_complete = words.shingles(width)
    positions = known.passing(hashes)
    positions = positions[is_complete[positions]]
    return positions, hashes[positions].view(np.int64)


def _count_shingles(
    widths: list[int], known: Broadcast[BloomFilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), ALPHANUMERIC_LOWER_TABLE)
        for width in widths:
            shingles, counts = np.unique(
                _find_candidate_shingles(words, width, known.value)[1],
                return_counts=True,
            )
            yield {"shingle": shingles, "frequency": counts}


def _build_probes(
    longest: dict[int, int],
    known: Broadcast[BloomFilter],
    prefixes: Broadcast[BloomFilter],
    texts: list[bytes],
) -> Columns:
    """Build a probe for each occurrence of a prefix shingle, with enough context to cover every window around it.

    ``support`` counts the shingles in the context that pass the ``known`` filter, an upper bound on the overlap of
    any of those windows.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TABLE)
    probes = [[] for _ in texts]
    for width, max_length in longest.items():
        known_positions, hashes = _find_candidate_shingles(words, width, known.value)
        prefix_indices = prefixes.value.passing(hashes)
        positions = known_positions[prefix_indices]
        doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        doc_offsets = words.offsets[doc_indices]
        starts = np.maximum(positions + width - max_length, doc_offsets)
        stops = np.minimum(positions + max_length, words.offsets[doc_indices + 1])
        supports = np.searchsorted(
            known_positions, stops - width, side="right"
        ) - np.searchsorted(known_positions, starts)
        probe_rows = np.column_stack(
            [
                doc_indices,
                doc_offsets,
                hashes[prefix_indices],
                positions,
                supports,
                starts,
                stops,
            ]
        )
        for (
            doc_index,
            doc_offset,
            shingle,
            position,
            support,
            start,
            stop,
        ) in probe_rows.tolist():
            probes[doc_index].append(
                (
                    shingle,
                    position - doc_offset,
                    support,
                    words.spelled(start, stop),
                    start - doc_offset,
                )
            )
    return {"n_words": words.counts, "probes": probes}


def _select_prefix_shingles(
    passage_sets: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Select each passage's rarest shingles, such that any window with the ``needed`` overlap contains one."""
    passage_shingles = passage_sets.selectExpr(
        "passage",
        "int(length)",
        "int(width)",
        "size(shingles) AS size",
        f"greatest(ceil(size(shingles) * {threshold}D - 1e-9), 1) AS needed",
        "explode(shingles) AS shingle",
    )
    with_frequencies = salted_join(
        passage_shingles, frequencies, ["shingle"], "left", spread_by="passage"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("passage").orderBy(F.asc_nulls_first("frequency"), "shingle")
    )
    prefixes = with_frequencies.withColumn("rarity", frequency_rank).filter(
        "rarity <= size - needed + 1 AND frequency IS NOT NULL"
    )
    return prefixes.drop("rarity", "frequency")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the windows around each candidate that have the required overlap, comparing words rather than hashes."""

    def build_shingles_sql(words_col: str) -> str:
        return f"transform(sequence(1, size({words_col}) - width + 1), i -> array_join(slice({words_col}, i, width), ' '))"

    windows_sql = """transform(
        sequence(greatest(place + width - length, 0), least(place, greatest(n_words - length, 0)), 1),
        start -> struct(
            start,
            size(array_intersect(wanted, slice(present, int(start - context_at) + 1, length - width + 1))) AS overlap,
            slice(around, int(start - context_at) + 1, length) = words AS verbatim))"""
    return (
        candidates.withColumns(
            {"words": F.split("passage", " "), "around": F.split("context", " ")}
        )
        .withColumns(
            {
                "wanted": F.expr(build_shingles_sql("words")),
                "present": F.expr(build_shingles_sql("around")),
            }
        )
        .selectExpr(
            "*", f"inline(filter({windows_sql}, found -> found.overlap >= needed))"
        )
        .selectExpr(
            *_DOCUMENT_KEY,
            "n_words",
            "passage",
            "start",
            "least(start + length, n_words) AS stop",
            "overlap / size AS containment",
            "verbatim",
        )
        .distinct()
    )


def containment_join(
    docs: DataFrame,
    passages: DataFrame,
    *,
    threshold: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ContainmentResult:
    """Find all passage-sized document windows that contain at least ``threshold`` of a passage's distinct shingles.

    ``passages`` is the output of ``item_passages``. A document shorter than the passage is treated as a single
    window. Word offsets are zero-based.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be in (0, 1], not {threshold}")
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    shingle_fn = partial(_shingle_passages, shingle_words)
    schema = "length long, width long, shingles array<long>"
    passage_sets = scratch.materialize(
        with_computed_columns(
            passages.select("passage").distinct(), "passage", shingle_fn, schema
        )
    )
    max_length_by_width = dict(
        passage_sets.groupBy("width").agg(F.max("length")).collect()
    )

    shingle_filter = broadcast_filter(passage_sets.select(F.explode("shingles")))
    counts = map_batches(
        texts.select("text"),
        partial(_count_shingles, list(max_length_by_width), shingle_filter),
        "shingle long, frequency long",
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    prefixes = scratch.materialize(
        _select_prefix_shingles(passage_sets, frequencies, threshold)
    )

    probe_fn = partial(
        _build_probes,
        max_length_by_width,
        shingle_filter,
        broadcast_filter(prefixes.select("shingle")),
    )
    with_probes = with_computed_columns(
        texts.withColumn("text_hash", F.xxhash64("text")),
        "text",
        probe_fn,
        _PROBE_SCHEMA,
    )
    with_probes = scratch.materialize(
        with_probes.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    probes = with_probes.select(
        *_DOCUMENT_KEY, "n_words", F.inline("probes")
    ).distinct()
    probes = probes.withColumn("spread", F.xxhash64(*_DOCUMENT_KEY, "place"))
    candidates = salted_join(probes, prefixes, ["shingle"], "inner", spread_by="spread")
    filtered_candidates = candidates.filter(
        "n_words - width + 1 >= needed AND support >= needed"
    )
    return ContainmentResult(
        with_probes.drop("probes"), _verify_candidates(filtered_candidates)
    )


def _compute_hit_stats(
    docs: DataFrame, benchmark: DataFrame, window_words: int, doc_id: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return all documents, and hit statistics for those that contain a benchmark window verbatim."""
    passages = materialize(item_passages(benchmark, window_words))
    result = containment_join(docs, passages, doc_id=doc_id, text=text)
    exact_matches = materialize(
        result.matches.filter("verbatim").withColumn(
            "spread", F.xxhash64(*_DOCUMENT_KEY)
        )
    )
    hits = salted_join(
        exact_matches, passages, ["passage"], "inner", spread_by="spread"
    )
    hits = hits.groupBy(*_DOCUMENT_KEY, "n_words").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    covered_words_sql = """aggregate(windows, struct(0L AS words, 0L AS reached), (sum, next) -> struct(
        sum.words + greatest(next.stop - greatest(next.start, sum.reached), 0) AS words,
        greatest(sum.reached, next.stop) AS reached)).words"""
    hits = hits.withColumn("n_hit", F.expr(covered_words_sql))
    contaminated_sql = (
        f"n_hit * {CONTAMINATION_THRESHOLD_DENOMINATOR} >= n_words AS contaminated"
    )
    return result.documents, hits.selectExpr(
        *_DOCUMENT_KEY, "n_hit", "item_ids", contaminated_sql
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Measure contamination against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Return one row per document, with only these columns:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``: the number of words covered by exact matches of benchmark windows;
    - ``item_ids``: the sorted ids of the matching items; items with null ids count toward ``n_hit`` but aren't listed;
    - ``contaminated``: whether at least 5% of the words are covered.
    """
    documents, hits = _compute_hit_stats(docs, benchmark, window_words, doc_id, text)
    return salted_join(
        documents, hits, _DOCUMENT_KEY, "left", spread_by="row"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(contaminated, false) AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving all columns."""
    documents, hits = _compute_hit_stats(docs, benchmark, window_words, doc_id, text)
    key = F.struct(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(to_utf8_bytes(text)).alias("text_hash"),
    )
    stored_key = F.struct(*_DOCUMENT_KEY).alias("key")
    return drop_rows_by_key(
        docs,
        key,
        documents.select(stored_key),
        hits.filter("contaminated").select(stored_key),
    )
