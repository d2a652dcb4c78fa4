"""Five-stage pipeline that converts raw documents into training tokens.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output, and the corpus directory containing the labels and the
benchmark. All but the last preserve their input columns. Null texts are treated as empty, so the first stage
drops them. Later stages also handle null texts, as well as duplicate rows, null ids and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.llm.bpe.columns import tokenizer_path, with_round_trip
from boomgate.llm.decontamination import drop_contaminated
from boomgate.llm.jaccard.join import drop_near_duplicates
from boomgate.llm.pii import redact_pii
from boomgate.llm.quality import drop_low_quality
from boomgate.llm.queries import (
    TOKENIZER_FILE,
    quality_model,
    table,
    token_digest_columns,
)
from boomgate.session import build_session
from boomgate.storage.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic thresholds or the tree-based quality model."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` from the redacted text."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count, and digests of the ids and the decoded text."""
    return with_round_trip(docs, tokenizer_path(TOKENIZER_FILE)).select(
        "doc_id", *token_digest_columns(), "token_ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages. Each result is kept as Parquet in the shared scratch directory until the next one is written."""
    docs = table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch:
            docs = current_scratch.materialize(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of raw documents into training tokens."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokens, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
