"""Tests for stored tables: key-based updates and table state after an interrupted write."""

import itertools
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boomgate.functions.calendar import utc_now
from boomgate.storage import journal
from boomgate.storage.bookmark import Bookmark
from boomgate.storage.files import Location
from boomgate.storage.scratch import Scratch, shared_folder
from boomgate.storage.table import IncompleteTableError, Partitioning, TableSpec
from tests.building import make_df
from tests.comparing import (
    list_parquet_files,
    count_parquet_rows,
    collect_sorted_tuples,
)

COLUMNS = {"key": "int", "value": "string"}
SPEC = TableSpec(
    "things",
    COLUMNS,
    ("key",),
    Partitioning("tens", "int(coalesce(key DIV 10, 0))"),
    "created_at",
)
INITIAL_ROWS = [(None, "nameless"), (1, "one"), (11, "eleven"), (21, "twenty-one")]


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table(SPEC)
    seeded_table.replace(make_df(spark, COLUMNS, INITIAL_ROWS))
    return seeded_table


@pytest.fixture
def poisoned(spark):
    """Return a DataFrame that raises an error when Spark tries to write it."""
    return spark.range(1).select(
        F.col("id").alias("key"),
        F.raise_error("on purpose").cast("string").alias("value"),
    )


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.table(SPEC).contents().dtypes == list(COLUMNS.items())
    assert warehouse.table(SPEC).read().isEmpty()


def test_replace_leaves_no_stale_rows(spark, table):
    assert table.replace(make_df(spark, COLUMNS, [(35, "new")])) == 1
    assert collect_sorted_tuples(table.read(), *COLUMNS) == [(35, "new")]
    assert table.replace(make_df(spark, COLUMNS, [])) == 0
    assert spark.read.parquet(table.path).isEmpty()


def test_upsert_modifies_only_affected_rows_and_partitions(spark, table):
    files_before = list_parquet_files(f"{table.path}/tens=2")
    start_time = utc_now()
    table.upsert(
        make_df(spark, COLUMNS, [(None, "named"), (11, None), (31, "thirty-one")])
    )

    assert collect_sorted_tuples(
        table.changes_since(start_time), *COLUMNS, "accion"
    ) == [
        (None, "named", "updated"),
        (1, "one", "kept"),
        (11, None, "updated"),
        (21, "twenty-one", "kept"),
        (31, "thirty-one", "inserted"),
    ]
    assert list_parquet_files(f"{table.path}/tens=2") == files_before


def test_upsert_can_delete_last_row_in_partition(spark, table):
    table.upsert(
        make_df(spark, COLUMNS, [(11, "gone"), (99, "gone")]),
        delete=F.col("value") == "gone",
    )
    assert collect_sorted_tuples(table.read(), "key") == [(None,), (1,), (21,)]


def test_failed_replace_preserves_existing_data(table, poisoned):
    with pytest.raises(Exception, match="on purpose"):
        table.replace(poisoned)
    assert collect_sorted_tuples(table.read(), *COLUMNS) == INITIAL_ROWS


def test_rewrite_publishes_staged_files_without_second_write(spark, table, monkeypatch):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        writes.append({file.name for file in list_parquet_files(path)})

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    table.rewrite(table.read([1]).withColumn("value", F.lit("changed")), [1])
    assert writes == [
        {file.name for file in list_parquet_files(f"{table.path}/tens=1")}
    ]


def test_replaced_files_are_retained_unless_written_by_current_process(
    spark, warehouse, table, monkeypatch
):
    table.replace(make_df(spark, COLUMNS, INITIAL_ROWS))
    assert list_parquet_files(warehouse.root) == list_parquet_files(table.path)

    monkeypatch.setattr(journal, "_published", set())
    table.replace(make_df(spark, COLUMNS, []))
    assert count_parquet_rows(list_parquet_files(f"{warehouse.root}/retired")) == len(
        INITIAL_ROWS
    )


def test_remove_rewrites_only_files_with_matching_rows(spark, table):
    table.append(make_df(spark, COLUMNS, [(12, "twelve"), (13, "thirteen")]))
    files_before = list_parquet_files(table.path)
    table.remove(make_df(spark, {"key": "int"}, [(12,), (21,), (99,)]))

    assert collect_sorted_tuples(table.read(), "key") == [(None,), (1,), (11,), (13,)]
    assert count_parquet_rows(list_parquet_files(table.path) - files_before) == 1


def test_small_appends_are_compacted(warehouse, monkeypatch):
    monkeypatch.setattr("boomgate.storage.table.MAX_APPENDS", 3)
    log_table = warehouse.table(TableSpec("log", COLUMNS))
    for key in range(5):
        log_table.append_row({"key": key, "value": None})
    assert (
        len(list_parquet_files(log_table.path)) == 2 and log_table.read().count() == 5
    )


def test_ledger_compacts_old_batches_and_allows_replay_of_latest(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("boomgate.storage.ledger.FAN_IN", 3)
    spec = TableSpec("sums", {"total": "bigint"})
    ledger = warehouse.ledger(spec, lambda df: df.selectExpr("sum(total) AS total"))
    for batch_id in [*range(10), 9, 10, 11, 12, 12]:
        ledger.record(spark.range(batch_id, batch_id + 1).toDF("total"), batch_id)

    assert ledger.folders() == [8, 11, 12] and collect_sorted_tuples(
        ledger.read(), "total"
    ) == [(12,), (30,), (36,)]
    with pytest.raises(ValueError, match="comes after"):
        ledger.record(spark.range(1).toDF("total"), 4)


def test_upsert_can_be_retried_after_initial_write_fails(spark, warehouse, poisoned):
    table = warehouse.table(SPEC)
    for _ in range(2):
        with pytest.raises(Exception, match="on purpose"):
            table.upsert(poisoned)
    table.upsert(make_df(spark, COLUMNS, INITIAL_ROWS))
    assert collect_sorted_tuples(table.read(), *COLUMNS) == INITIAL_ROWS


def test_rewrite_failure_during_staging_leaves_table_unchanged(table, poisoned):
    with pytest.raises(Exception, match="on purpose"):
        table.rewrite(poisoned, [0])
    assert collect_sorted_tuples(table.read(), *COLUMNS) == INITIAL_ROWS


@pytest.mark.parametrize("moves_done", range(4))
def test_recover_completes_rewrite_interrupted_during_publish(
    spark, warehouse, table, monkeypatch, moves_done
):
    move_counter = itertools.count()
    original_move_to = Location.move_to

    def move_or_interrupt(location, path):
        if next(move_counter) == moves_done:
            raise InterruptedError
        original_move_to(location, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_interrupt)
        table.upsert(make_df(spark, COLUMNS, [(1, "changed"), (11, "too")]))
    with pytest.raises(IncompleteTableError):
        table.read()

    warehouse.table(SPEC).recover()
    assert dict(collect_sorted_tuples(table.read(), *COLUMNS)) == dict(INITIAL_ROWS) | {
        1: "changed",
        11: "too",
    }


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_202401010000_0001_m_000000", "tens=2"
    )
    shutil.copytree(f"{table.path}/tens=2", stale_task_dir)
    table.append(make_df(spark, COLUMNS, [(41, "new")]))
    assert collect_sorted_tuples(table.read(), *COLUMNS) == [*INITIAL_ROWS, (41, "new")]


def test_bookmark_returns_none_when_missing_or_truncated(spark, tmp_path):
    bookmark = Bookmark(spark, str(tmp_path / "whole"))
    assert bookmark.get() is None
    bookmark.set(23)
    assert bookmark.get() == 23

    (tmp_path / "cut").write_text((tmp_path / "whole").read_text()[:-1])
    assert Bookmark(spark, str(tmp_path / "cut")).get() is None


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "boomgate.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    (tmp_path / "another job").mkdir()
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert list_parquet_files(tmp_path)
    assert [entry.name for entry in tmp_path.iterdir()] == ["another job"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
