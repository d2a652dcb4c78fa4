"""Quality filtering with two fixed thresholds, followed by boosted trees over document-level statistics.

Words are delimited by ASCII whitespace. Null or blank texts have all-zero counts and fail the minimum word count.
"""

import string
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.boosting import (
    FALLING,
    FREE,
    RISING,
    BoostingConfig,
    TreeEnsemble,
    constant_ensemble,
    fit_ensemble,
)
from boomgate.llm.tasks import Columns, with_computed_columns
from boomgate.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    is_repeated,
    is_run_start,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
# Maximum number of labelled documents collected to the driver for training, each as a small feature vector.
MAX_TRAINING_ROWS = 20_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Byte classes to count. Each code point is counted by its UTF-8 leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b
        for b in range(256)
        if not 0x80 <= b < 0xC0 and chr(b) not in string.whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!?",
    "n_full_stops": b".",
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    np.int64,
)

# Each feature is (numerator, denominator, monotonic constraint on the score). A denominator of None means 1.
FEATURES = (
    ("n_words", None, RISING),
    ("word_chars", "n_words", FREE),
    ("n_words", "n_lines", FREE),
    ("n_symbols", "n_words", FALLING),
    ("n_dup_lines", "n_lines", FALLING),
    ("n_repeat_words", "n_words", FALLING),
    ("n_distinct_words", "n_words", FREE),
    ("n_capitals", "word_chars", FALLING),
    ("n_digits", "word_chars", FALLING),
    ("n_punctuation", "word_chars", FALLING),
    ("n_exclamations", "n_words", FALLING),
    ("n_full_stops", "n_words", FREE),
    ("n_finished_lines", "n_lines", RISING),
)


def _line_counts(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, duplicates of an earlier line, and lines with sentence-ending punctuation."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip()[-1] in b'.!?"' for line in lines),
    )


def _repetition_counts(
    word_hashes: np.ndarray, shingle_hashes: np.ndarray
) -> tuple[int, int]:
    """Count distinct words, and words covered by a shingle that occurs more than once."""
    order = np.argsort(shingle_hashes)
    repeated_starts = order[is_repeated(shingle_hashes[order])]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return np.count_nonzero(is_run_start(np.sort(word_hashes))), np.count_nonzero(
        covered
    )


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute all counts used by the quality rules and model features."""
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    shingle_hashes, is_complete = words.shingles(REPEAT_WINDOW)
    spans = map(slice, words.offsets.tolist(), words.offsets[1:].tolist())
    counts = [
        (
            *_line_counts(text),
            *_repetition_counts(
                words.hashes[span], shingle_hashes[span][is_complete[span]]
            ),
            *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_LOOKUP,
        )
        for text, span in zip(texts, spans)
    ]
    names = [
        "n_lines",
        "n_dup_lines",
        "n_finished_lines",
        "n_distinct_words",
        "n_repeat_words",
        *_BYTE_CLASSES,
    ]
    return {"n_words": words.counts, **dict(zip(names, np.array(counts, np.int64).T))}


def feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _extract_features(texts: list[bytes]) -> Columns:
    return {"features": list(feature_matrix(text_statistics(texts)))}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> TreeEnsemble:
    """Train the model on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``quality`` (1 is good).

    Documents are sampled by a hash of their id, so row order doesn't matter. Null and conflicting labels are
    ignored. If either class has too few documents to fill a leaf, the model accepts everything.
    """
    texts_df = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    consistent_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels_df = consistent_labels_df.join(
        texts_df.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample_df = texts_df.join(
        F.broadcast(matched_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)),
        "doc_id",
    )
    features_df = with_computed_columns(
        sample_df, "text", _extract_features, "features array<double>"
    ).select("doc_id", "features", "label")
    rows = (
        features_df.orderBy(F.xxhash64("doc_id"), "features").limit(max_rows).collect()
    )
    features = np.array([row.features for row in rows])
    targets = np.array([row.label for row in rows])
    if min(np.sum(targets == 0), np.sum(targets == 1)) < settings.min_leaf_rows:
        return constant_ensemble(np.inf)
    return fit_ensemble(
        features, targets, [constraint for *_, constraint in FEATURES], settings
    )


def _score_texts(model: TreeEnsemble, min_score: float, texts: list[bytes]) -> Columns:
    counts = text_statistics(texts)
    scores = model.probabilities(feature_matrix(counts))
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return counts | {
        "base_failed": failed,
        "kept": ~failed & (scores >= min_score),
        "quality_score": scores,
    }


def with_quality(
    docs: DataFrame,
    model: TreeEnsemble = constant_ensemble(np.inf),
    *,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the following quality columns without a shuffle. If no model is given, only the fixed thresholds apply.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in three-word shingles that occur more than once;
    - ``base_failed``: fewer than 50 words, or more than half of them repeated;
    - ``quality_score`` (predicted probability that the text is good) and ``kept`` (passes both thresholds and model).
    """
    schema = (
        ", ".join(f"{name} long" for name in COUNT_COLUMNS)
        + ", base_failed boolean, kept boolean, quality_score double"
    )
    return with_computed_columns(
        docs, text, partial(_score_texts, model, min_score), schema
    )


def drop_low_quality(
    docs: DataFrame, model: TreeEnsemble, *, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the rows that ``with_quality`` marks as ``kept``, with only their original columns."""
    wrapped_df = docs.select(F.col(text).alias("text"), F.struct("*").alias("document"))
    return (
        with_quality(wrapped_df, model, min_score=min_score)
        .filter("kept")
        .select("document.*")
    )
