"""Predefined queries over a corpus directory. Each applies one operator to a whole table and summarises its output.

The directory holds ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality) as ``NAME.parquet``. Long outputs are hashed with SHA-256, so runs are easy to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.llm import pii, quality
from boomgate.llm.boosting import TreeEnsemble
from boomgate.llm.bpe.columns import tokenizer_path, with_round_trip
from boomgate.llm.decontamination import measure_contamination
from boomgate.llm.jaccard.join import duplicate_groups
from boomgate.llm.licenses.scan import with_licenses
from boomgate.llm.maintext.extraction import train_extractor, with_main_text
from boomgate.llm.secrets import scan as secrets
from boomgate.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_template_tree,
    label_by_content,
    with_url_verdicts,
)
from boomgate.llm.warc.reader import build_archive_index, read_warc
from boomgate.llm.warc.writer import write_warc
from boomgate.storage.scratch import Scratch

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_model(spark: SparkSession, sf_dir: str) -> TreeEnsemble:
    """Train a quality model on the corpus's labelled documents."""
    return quality.train_quality_model(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the digests of the token ids and decoded text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _span_summary_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the count of each base kind, a digest of the base spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect email addresses, network addresses, card numbers, phone numbers and other PII in each document."""
    return pii.with_pii(table(spark, sf_dir, "documents")).select(
        "doc_id", *_span_summary_columns("pii", pii.BASE_KINDS)
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages_df = table(spark, sf_dir, "pages")
    extracted_df = with_main_text(pages_df, train_extractor(pages_df))
    return extracted_df.selectExpr(
        "page_id", "url", "main_text AS text", "bigint(length(main_text)) AS n_chars"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials and key-like tokens in each document."""
    scanned_df = secrets.with_secrets(table(spark, sf_dir, "documents"))
    return scanned_df.select(
        "doc_id", *_span_summary_columns("secrets", secrets.BASE_KINDS)
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize and decode each document, returning its token count and digests."""
    encoded_df = with_round_trip(
        table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return encoded_df.select("doc_id", *token_digest_columns())


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the archive index."""
    archive_dir = Scratch(spark).path("archives")
    write_warc(table(spark, sf_dir, "pages"), archive_dir)
    return build_archive_index(read_warc(spark, archive_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    scored_df = quality.with_quality(
        table(spark, sf_dir, "documents"), quality_model(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    return measure_contamination(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences in each document. ``score`` is the highest confidence among unsuppressed detections."""
    scanned_df = with_licenses(table(spark, sf_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("licenses", lambda detection: detection["is_base"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(filter(licenses, found -> NOT found.suppressed).confidence), 0D) AS score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the content of pages with similar URLs."""
    pages_df = table(spark, sf_dir, "pages")
    tree = fit_template_tree(label_by_content(pages_df))
    return with_url_verdicts(pages_df.select("page_id", "url"), tree, URL_RULES).drop(
        "url"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return duplicate_groups(table(spark, sf_dir, "documents"))
