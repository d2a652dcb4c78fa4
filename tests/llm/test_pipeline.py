"""Test the pipeline on injected bad records, and all operators on empty and edge-case tables. All PII is synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from boomgate.llm import queries
from boomgate.llm.bpe.columns import tokenizer_path
from boomgate.session import run_concurrently
from tests.comparing import bag, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, TABLE_SCHEMAS, random_prose, write_corpus

QUERIES = [
    queries.personal_data,
    queries.main_text,
    queries.secret_spans,
    queries.token_round_trip,
    queries.archive_round_trip,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.license_labels,
    queries.url_verdicts,
    queries.near_duplicate_groups,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "n_words kept pii secrets token_ids licenses host shape row key document count label digest a.b".split()


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_prose(rng, 120) for _ in range(30)]
    item = random_prose(rng, 30)
    low_quality_texts = [random_prose(rng, 120).replace(" ", "$$$ ") for _ in range(12)]
    pii_prefix = random_prose(rng, 100)
    texts_to_drop = [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{random_prose(rng, 100)} {item}",
        random_prose(rng, 20),
        None,
        "again " * 90,
    ]
    texts = [
        *clean_texts,
        f"{pii_prefix} ann@example.org",
        *low_quality_texts,
        *texts_to_drop,
    ]
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(31, 40)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=enumerate(texts), labels=labels, benchmark=[(1, item)]
    )

    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = [
        reference.encode(text, add_special_tokens=False).ids
        for text in [*clean_texts, f"{pii_prefix} [EMAIL]"]
    ]
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids"
    ) == list(enumerate(expected))


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (None, None),
        (7, "a@b.org " + random_prose(random.Random(1), 60)),
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=rows,
        pages=[
            (page_id, text and f"http://{text[:9]}/a", text) for page_id, text in rows
        ],
        benchmark=[(None, None), (1, "x"), (1, "x")],
        labels=[(None, None), (7, 1), (7, 1), (5, 0)],
    )
    conflict_dir = tmp_path_factory.mktemp("clashing")
    for name in TABLE_SCHEMAS:
        extended_df = queries.table(spark, edge_case_dir, name).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        )
        extended_df.write.parquet(f"{conflict_dir}/{name}.parquet")
    return {
        "odd": edge_case_dir,
        "clashing": str(conflict_dir),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


def run_query_on_folders(spark, folders, query):
    return run_concurrently(
        spark,
        {
            kind: lambda path=path: query(spark, path).toArrow()
            for kind, path in folders.items()
        },
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_preserve_row_count_and_ignore_extra_columns(spark, folders, query):
    results = run_query_on_folders(spark, folders, query)
    assert (results["odd"].num_rows, results["empty"].num_rows) == (
        len(EDGE_CASE_TEXTS) + 3,
        0,
    )
    assert results["empty"].schema.types == results["odd"].schema.types
    assert bag(results["clashing"]) == bag(results["odd"])


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_handle_edge_cases_and_preserve_input_columns(
    spark, folders, name, stage
):
    results = run_query_on_folders(
        spark,
        folders,
        lambda _, path: stage(spark, queries.table(spark, path, "documents"), path),
    )
    expected_row_counts = {
        "quality": 1,
        "near_duplicates": 9,
        "decontamination": 9,
        "pii": 10,
        "bpe": 10,
    }
    assert (results["odd"].num_rows, results["empty"].num_rows) == (
        expected_row_counts[name],
        0,
    )
    assert bag(results["clashing"].select(results["odd"].column_names)) == bag(
        results["odd"]
    )
    if name != "bpe":
        assert results["clashing"].column_names == [
            *TABLE_SCHEMAS["documents"],
            *CONFLICTING_COLUMN_NAMES,
        ]
        assert {
            value
            for column in CONFLICTING_COLUMN_NAMES
            for value in results["clashing"][column].to_pylist()
        } == {"extra"}
