"""Builders for small test corpora. All text is synthetic."""

import hashlib
import random
import re
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_arrow_table, make_df

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "😀 É İ ß\x00\x1c\x85\xa0 wörd",
    "word " * 30_000,
    "y" * 100_000,
]

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def random_prose(rng: random.Random, num_words: int) -> str:
    syllables = [
        "an",
        "be",
        "co",
        "dé",
        "er",
        "fu",
        "gi",
        "hö",
        "in",
        "ja",
        "ko",
        "le",
        "mi",
        "no",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def generate_fuzz_texts(
    rng: random.Random, fragments: list[str], num_texts: int, max_fragments: int
) -> list[str]:
    """Generate texts from random fragments to exercise adjacent and overlapping pattern matches."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(num_texts)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)


def write_corpus(output_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write a corpus directory. Omitted tables are empty, and omitted trailing columns are null."""
    for name, schema in TABLE_SCHEMAS.items():
        row_dicts = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            make_arrow_table(schema, row_dicts), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def read_sample_texts(data_dir: str) -> list[str]:
    return [text for (text,) in read_sample_rows(data_dir, "documents", "text")]
