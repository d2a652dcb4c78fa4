"""Check each built-in query against its expected schema and reference SQL on typical, edge-case and empty input."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from boomgate import plans
from tests.building import write_datasets
from tests.comparing import assert_same_rows, run_duckdb_sql

HELPER_MODULES = ("inputs", "layer_sql")
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .splitlines()[1:]
)


def discover_queries():
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in HELPER_MODULES:
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            for name, query in vars(module).items():
                if getattr(
                    query, "__module__", None
                ) == module.__name__ and not name.startswith("_"):
                    yield pytest.param(
                        query, getattr(module, f"{name.upper()}_SQL", None), id=name
                    )


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory):
    return {
        "ordinary": data_dir,
        "awkward": awkward_dir,
        "empty": write_datasets(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, each in its own session to avoid temp view name collisions."""

    def run_query(query, kind):
        df = query(spark.newSession(), folders[kind])
        return ", ".join(map(" ".join, df.dtypes)), df.toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["kind"]): pool.submit(
            run_query, case["query"], case["kind"]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries()))
@pytest.mark.parametrize("kind", ["ordinary", "awkward", "empty"])
def test_query_matches_expected_schema_and_reference_sql(
    results, folders, kind, query, statement
):
    schema, rows = results[query, kind].result()
    assert schema == EXPECTED_COLUMNS.get(query.__name__, schema)
    if statement:
        assert_same_rows(rows, run_duckdb_sql(statement, folders[kind]))
    else:
        assert rows.num_rows > 0 or kind == "empty"
