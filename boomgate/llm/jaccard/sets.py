"""Build distinct shingle sets from texts and select the candidates for the similarity join.

Shingles that occur in only one document come first in the global ordering and never contribute to an overlap. They
make up the bulk of most documents, so they are identified in a cheap first pass, at six bytes per shingle. That pass
uses truncated hashes; a collision can only make a shingle look shared, so there are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boomgate.llm.bitfilter import BloomFilter, broadcast_filter
from boomgate.llm.tasks import (
    Columns,
    rebatch_by_text_size,
    map_batches,
    map_groups,
    slice_by_bytes,
    slice_text_batches,
    to_utf8_bytes,
)
from boomgate.llm.words import (
    WHITESPACE_LOWER_TABLE,
    TokenizedTexts,
    is_repeated,
    is_run_start,
)
from boomgate.schemas import to_ddl
from boomgate.storage.scratch import Scratch

# Text bytes per batch. Shingles are combined map-side, so a frequent shingle is shuffled only once per batch.
BATCH_BYTES = 8 << 20
# Approximate text bytes per hash range. A task holds the shingles of one range in memory at a time.
RANGE_BYTES = 8 << 20
MIN_RANGES = 128
# Documents are identified by a 16-bit slot within their batch. This value marks a shingle found in several of them.
MULTIPLE_DOCS_SENTINEL = 0xFFFF

_DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "row_key": "long",
    "fingerprint": "binary",
    "n_shingles": "long",
    "n_shared_in_batch": "long",
}
_RANGE_COLUMNS = {"hash_range": "int", "hashes": "binary", "slots": "binary"}


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus. Each ``node`` represents all documents with the same non-empty set."""

    # One row per input row: row (a unique row id), doc_id, row_key, fingerprint (null for an empty set), n_shingles.
    documents: DataFrame
    # One row per node: node, fingerprint, n_shingles, copies, first (its representative document).
    nodes: DataFrame
    # Candidate nodes that may match another node: node, n_shingles, copies, shingles.
    contenders: DataFrame


def row_key(doc_id: str, text: str) -> Column:
    """Hash the id and text to distinguish rows that have duplicate or null ids but different texts."""
    return F.xxhash64(F.col(doc_id).cast("long"), to_utf8_bytes(text))


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        shingle_set
        for chunk in slice_by_bytes(texts)
        for shingle_set in TokenizedTexts(
            texts[chunk].to_pylist(), WHITESPACE_LOWER_TABLE
        ).shingle_sets(width)
    ]


def _compute_fingerprints(sets: list[np.ndarray]) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in sets
    ]


def _index_batches(
    width: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign row ids and yield one row per document, plus one row of packed shingles per batch and hash range."""
    first_row_id = TaskContext.get().partitionId() << 33
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        sets = _build_shingle_sets(batch["text"], width)
        sizes = [len(shingle_set) for shingle_set in sets]
        packed = np.concatenate(sets) << np.uint64(16)
        packed |= np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
        packed.sort()
        slots, hashes = packed.astype(np.uint16), packed >> np.uint64(16)
        is_shared = is_repeated(hashes)
        is_first = is_run_start(hashes)
        yield dict.fromkeys(_RANGE_COLUMNS, [None] * len(sets)) | {
            "row": first_row_id + np.arange(len(sets)),
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "fingerprint": _compute_fingerprints(sets),
            "n_shingles": sizes,
            "n_shared_in_batch": np.bincount(slots[is_shared], minlength=len(sets)),
        }
        slots[is_shared] = MULTIPLE_DOCS_SENTINEL
        slots, hashes = slots[is_first], hashes[is_first]
        hash_range = ((hashes >> np.uint64(16)) * np.uint64(ranges)) >> np.uint64(32)
        range_starts = np.flatnonzero(is_run_start(hash_range))
        yield dict.fromkeys(_DOCUMENT_COLUMNS, [None] * len(range_starts)) | {
            "row": [first_row_id] * len(range_starts),
            "hash_range": hash_range[range_starts].tolist(),
            "hashes": [
                chunk.tobytes()
                for chunk in np.split(hashes.astype(np.uint32), range_starts)[1:]
            ],
            "slots": [chunk.tobytes() for chunk in np.split(slots, range_starts)[1:]],
        }
        first_row_id += len(sets)


def _count_cross_batch_shingles(packs: list[tuple]) -> Iterator[dict]:
    """Count each document's shingles in one hash range that are unique within its batch but occur in another batch."""
    hashes = np.frombuffer(b"".join(pack.hashes for pack in packs), np.uint32)
    slots = np.frombuffer(b"".join(pack.slots for pack in packs), np.uint16)
    first_row_ids = np.repeat(
        [pack.row for pack in packs], [len(pack.slots) // 2 for pack in packs]
    )
    packed = np.sort(
        hashes.astype(np.uint64) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    shared_indices = packed[is_repeated(packed >> np.uint64(32))].astype(np.uint32)
    shared_indices = shared_indices[slots[shared_indices] != MULTIPLE_DOCS_SENTINEL]
    row_ids, counts = np.unique(
        first_row_ids[shared_indices] + slots[shared_indices], return_counts=True
    )
    yield {"node": row_ids, "n_shared": counts}


def _shingle_selected_rows(
    width: int, wanted: Broadcast[BloomFilter], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    filtered_batches = (
        batch.take(wanted.value.passing(batch["row_key"].to_numpy()))
        for batch in batches
    )
    for batch in slice_text_batches(filtered_batches):
        sets = _build_shingle_sets(batch["text"], width)
        shingles = [shingle_set.view(np.int64) for shingle_set in sets]
        yield {
            "row_key": batch["row_key"],
            "fingerprint": _compute_fingerprints(sets),
            "shingles": shingles,
        }


def _build_documents_and_nodes(
    texts: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_ranges = max(MIN_RANGES, text_bytes // RANGE_BYTES)
    n_tasks = min(
        n_ranges, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_ranges += -n_ranges % n_tasks
    schema = to_ddl({"row": "long", **_DOCUMENT_COLUMNS, **_RANGE_COLUMNS})
    # Materialize so that every consumer sees the same row ids and batches, even after an executor is lost.
    with Scratch(texts.sparkSession) as temp_scratch:
        indexed = temp_scratch.materialize(
            map_batches(texts, partial(_index_batches, width, n_ranges), schema)
        )
        documents = scratch.materialize(
            indexed.filter("hash_range IS NULL").select("row", *_DOCUMENT_COLUMNS)
        )
        packed_shingles = indexed.filter("hash_range IS NOT NULL").select(
            "row", *_RANGE_COLUMNS
        )
        partial_counts = map_groups(
            packed_shingles,
            ["hash_range"],
            _count_cross_batch_shingles,
            "node array<long>, n_shared array<long>",
            tasks=n_tasks,
        )
        shared_counts = partial_counts.select(
            F.inline(F.arrays_zip("node", "n_shared"))
        )
        shared_counts = shared_counts.groupBy("node").agg(
            F.sum("n_shared").alias("n_shared")
        )
        nodes = (
            documents.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("row").alias("node"),
                F.count("*").alias("copies"),
                F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key))").alias(
                    "first"
                ),
                F.min_by("n_shared_in_batch", "row").alias("n_shared_in_batch"),
            )
            .join(shared_counts, "node", "left")
            .withColumn("n_shared", F.expr("coalesce(n_shared, 0) + n_shared_in_batch"))
        )
        return documents.drop("n_shared_in_batch"), scratch.materialize(
            nodes.drop("n_shared_in_batch")
        )


def shingle_sets(
    docs: DataFrame,
    doc_id: str,
    text: str,
    width: int,
    threshold: Fraction,
    scratch: Scratch,
) -> ShingleSets:
    """Group documents with identical shingle sets and compute the shingles of the candidate sets.

    A set is a candidate if the fraction of its shingles shared with other documents is at least ``threshold``.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        row_key(doc_id, text).alias("row_key"),
        to_utf8_bytes(text).alias("text"),
    )
    documents, nodes = _build_documents_and_nodes(texts, width, scratch)
    candidates = nodes.filter(
        f"n_shared * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    candidates = candidates.select(
        "node", "n_shingles", "copies", "fingerprint", "first.row_key"
    )
    candidate_shingles = map_batches(
        texts.drop("doc_id"),
        partial(
            _shingle_selected_rows,
            width,
            broadcast_filter(candidates.select("row_key")),
        ),
        "row_key long, fingerprint binary, shingles array<long>",
    )
    join_keys = ["row_key", "fingerprint"]
    return ShingleSets(
        documents,
        nodes.drop("n_shared"),
        candidate_shingles.dropDuplicates(join_keys)
        .join(candidates, join_keys)
        .drop(*join_keys),
    )
