"""Test the streaming jobs, stopping them after each batch of files and replaying their last micro-batch."""

import os
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext

from boomgate.cli import STREAMING_JOBS
from boomgate.jobs.extract import extract
from boomgate.jobs.load import load
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming import counts, duplicates, ingest
from boomgate.streaming.replay import split_into_batches
from boomgate.streaming.runner import StreamOptions, await_all
from tests.building import (
    access,
    as_json,
    daily_with_barriers,
    write_csv,
    make_document_rows,
    records,
    silver,
    write_parquet,
)
from tests.comparing import assert_same_rows, collect_sorted_tuples

SEVEN_AM = datetime(2024, 3, 7, 7)


class StreamHarness:
    """Write input batches to the landing directory and run streaming queries to completion."""

    def __init__(self, warehouse, landing, start_streams):
        self._warehouse = warehouse
        self._landing = landing
        self._start_streams = start_streams
        self._numbers = count(1)

    def run(self):
        queries = self._start_streams(self._warehouse, str(self._landing))
        await_all(queries)
        return queries

    def send(self, rows, dataset="access_records"):
        rows_with_ids = [{"bronce_id": next(self._numbers), **row} for row in rows]
        write_parquet(
            self._landing / f"{rows_with_ids[0]['bronce_id']}.parquet",
            dataset,
            rows_with_ids,
        )
        return self.run()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        for commits_dir in Path(self._warehouse.root).glob("checkpoints/*/commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.run()


def make_delayed_access(event_time, **delay):
    return access(str(event_time), raw_loaded_at=event_time + timedelta(**delay))


def test_bronze_ingests_each_file_exactly_once_across_stream_and_batch(
    warehouse, landing
):
    harness = StreamHarness(warehouse, landing, ingest.start_bronze_ingest)
    write_csv(landing / "batch.csv", [access(), access(), '"bad'])
    extract(warehouse, str(landing))
    for name in ("first.csv", "second.csv"):
        write_csv(landing / name, [access(), access(), '"bad'])
        harness.run()
        harness.repeat_last_batch()

    file_names = ["batch.csv", "first.csv", "second.csv"]
    source_file_by_id = dict(
        collect_sorted_tuples(warehouse.bronze.read(), "bronce_id", "source_file")
    )
    assert list(source_file_by_id.values()) == sorted(file_names * 2)
    assert collect_sorted_tuples(
        warehouse.bronze.quarantined_lines(), "source_file"
    ) == [(name,) for name in file_names]
    assert extract(warehouse, str(landing)).inserted == 0


def test_bronze_stream_does_not_launch_one_task_per_file(spark, warehouse, landing):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    for i in range(100):
        (gate_dir := landing / f"gate {i}").mkdir()
        write_csv(gate_dir / f"{i}.csv", [access()])

    def run_marker_stage():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = run_marker_stage()
    await_all(ingest.start_bronze_ingest(warehouse, str(landing)))
    stages = filter(
        None, map(tracker.getStageInfo, range(first_stage_id, run_marker_stage()))
    )

    assert max(stage.numTasks for stage in stages) <= 2 * sc.defaultParallelism
    assert collect_sorted_tuples(warehouse.bronze.read(), "source_file") == sorted(
        (f"{i}.csv",) for i in range(100)
    )


def test_backlog_is_scanned_for_hidden_files_once(warehouse, landing, caplog):
    for name in ("first.csv", "second.csv", "_hidden.csv"):
        write_csv(landing / name, [access()])
    await_all(
        ingest.start_bronze_ingest(
            warehouse, str(landing), StreamOptions(files_per_batch=1)
        )
    )

    assert collect_sorted_tuples(warehouse.bronze.read(), "load_id") == [(1,), (2,)]
    assert caplog.text.count("_hidden.csv") == 1


def test_polling_bronze_stream_uses_caller_session_and_logs_new_hidden_files(
    spark, warehouse, landing, caplog
):
    original_conf = spark.conf.getAll
    [query] = ingest.start_bronze_ingest(
        warehouse, str(landing), StreamOptions("1 second")
    )
    try:
        for i in (1, 2):
            write_csv(landing / f"_{i}.csv", [access()])
            write_csv(staging_path := landing.parent / "complete", [access()])
            staging_path.rename(landing / f"{i}.csv")
            # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        assert (
            query.id in [active.id for active in spark.streams.active]
            and spark.conf.getAll == original_conf
        )
    finally:
        query.stop()
    assert (
        collect_sorted_tuples(warehouse.bronze.read(), "source_file")
        == [("1.csv",), ("2.csv",)]
        and "_2.csv" in caplog.text
    )


def test_unreadable_documents_are_quarantined_and_counted(warehouse, landing):
    harness = StreamHarness(warehouse, landing, ingest.start_silver_clean)
    harness.send(make_document_rows([as_json(access()), "{cut"]), "bronze_documents")
    [query] = harness.send(
        make_document_rows(["{}", "[]", ""], first_id=3), "bronze_documents"
    )
    harness.repeat_last_batch()

    assert query.recentProgress[0].observedMetrics["documents"]["unreadable"] == 2
    assert collect_sorted_tuples(
        ingest.streamed_silver(warehouse), "bronce_id", "is_valid"
    ) == [(1, True), (3, False)]
    assert collect_sorted_tuples(
        ingest.read_streamed_unreadable_documents(warehouse), "bronce_id"
    ) == [(2,), (4,), (5,)]


def test_hourly_counts_enforce_allowed_lateness_and_keep_no_state(warehouse, landing):
    harness = StreamHarness(warehouse, landing, counts.start_hourly_access)
    end_of_hour = SEVEN_AM + timedelta(seconds=3599)
    two_days_later = end_of_hour + timedelta(hours=48)
    next_month = SEVEN_AM + timedelta(days=30)
    harness.send(
        [
            make_delayed_access(SEVEN_AM, seconds=-1),
            make_delayed_access(SEVEN_AM),
            make_delayed_access(SEVEN_AM, hours=48, seconds=1),
            make_delayed_access(two_days_later),
        ]
    )
    harness.send([make_delayed_access(end_of_hour, hours=48)])
    counts_query = harness.send([make_delayed_access(next_month, hours=1)])[0]
    harness.repeat_last_batch()

    actual = collect_sorted_tuples(
        warehouse.table(counts.LIVE_HOURLY_ACCESS).read(), "inicio", "total_accesos"
    )
    assert actual == [
        (SEVEN_AM, 2),
        (SEVEN_AM + timedelta(hours=48), 1),
        (next_month, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.table(counts.UNTIMELY_ACCESSES).read(), "bronce_id"
    ) == [(1,), (3,)]
    assert not counts_query.lastProgress.stateOperators


def test_on_time_records_are_counted_regardless_of_file_arrival_order(
    warehouse, landing
):
    harness = StreamHarness(warehouse, landing, counts.start_hourly_access)
    harness.send([make_delayed_access(SEVEN_AM + timedelta(days=30), hours=1)])
    harness.send(
        [make_delayed_access(SEVEN_AM, hours=1), make_delayed_access(SEVEN_AM, days=3)]
    )
    assert collect_sorted_tuples(
        warehouse.table(counts.LIVE_HOURLY_ACCESS).read(), "total_accesos"
    ) == [(1,), (1,)]
    assert collect_sorted_tuples(
        warehouse.table(counts.UNTIMELY_ACCESSES).read(), "bronce_id"
    ) == [(3,)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_files_are_ingested_regardless_of_modification_time(warehouse, landing, name):
    for i in (1, 2):
        path = landing / f"{i}.{'csv' if name == 'bronze' else 'parquet'}"
        if name == "bronze":
            write_csv(path, [access()])
        elif name in ("silver", "cleaned"):
            write_parquet(
                path, "bronze_documents", make_document_rows([as_json(access())], i)
            )
        else:
            write_parquet(path, "access_records", [access(bronce_id=i)])
        if i == 2:
            os.utime(path, (1e9, 1e9))
        queries = StreamHarness(warehouse, landing, STREAMING_JOBS[name]).run()
        assert all(
            any(progress.numInputRows for progress in query.recentProgress)
            for query in queries
        )


def test_silver_stream_flags_earlier_duplicates_and_feeds_gold(warehouse, landing):
    harness = StreamHarness(warehouse, landing, ingest.start_silver_table)
    harness.send(make_document_rows([as_json(access()), "{}"]), "bronze_documents")
    assert collect_sorted_tuples(
        warehouse.silver.read(), "bronce_id", "duplicate_marker"
    ) == [(1, None), (2, None)]
    harness.send(
        make_document_rows(["{cut", as_json(access())], first_id=3), "bronze_documents"
    )
    harness.repeat_last_batch()

    actual = collect_sorted_tuples(
        warehouse.silver.read(), "bronce_id", "duplicate_marker"
    )
    assert actual == [(1, "DUPLICADO"), (2, None), (4, "DUPLICADO")]
    assert (
        collect_sorted_tuples(warehouse.unreadable.read(), "bronce_id") == [(3,)]
        and load(warehouse).processed == 3
    )


def test_daily_table_matches_full_rebuild_after_each_batch(spark, warehouse, landing):
    harness = StreamHarness(warehouse, landing, counts.start_daily_occupancy)
    sent_rows = []
    late_rows = [access("2021-05-03 13:00:00", descanso_oficial="sí")] * 2
    for batch in (
        [access(placa=None)],
        [access("2021-05-03 07:00:00"), access()],
        late_rows,
    ):
        harness.send(batch)
        sent_rows += batch
        expected_df = daily_with_barriers(silver(spark, sent_rows))
        assert_same_rows(warehouse.daily.contents(), expected_df)
    harness.repeat_last_batch()
    assert_same_rows(warehouse.daily.contents(), expected_df)


def test_capacity_alert_is_raised_immediately_then_escalated(warehouse, landing):
    harness = StreamHarness(warehouse, landing, counts.start_capacity_alerts)
    snapshots = []
    for batch in (
        [access()] * 30,
        [access()],
        [access()] * 20,
        [access(hora="07:59:00", capacidad_sobrepasada="1")],
    ):
        harness.send(batch)
        snapshots.append(
            collect_sorted_tuples(
                warehouse.table(counts.CAPACITY_ALERTS).read(),
                "total_accesos",
                "nivel_alerta",
                "primer_evento",
            )
        )
    assert snapshots == [
        [],
        [(31, "🟡 MEDIO", None)],
        [(51, "🟠 ALTO", None)],
        [(52, "🔴 CRÍTICO - SOBREPASADO", datetime(2024, 3, 7, 7, 59))],
    ]
    harness.repeat_last_batch()
    assert collect_sorted_tuples(
        warehouse.table(counts.CAPACITY_ALERTS).read().filter("raised_at < updated_at"),
        "total_accesos",
    ) == [(52,)]


def test_polling_stream_sets_state_partitions_and_preserves_session_conf(
    spark, landing, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    [query] = counts.start_capacity_alerts(
        warehouse, str(landing), StreamOptions("1 second", state_partitions=3)
    )
    try:
        for i in (1, 2):
            overcapacity_row = access(bronce_id=i, capacidad_sobrepasada="sí")
            write_parquet(tmp_path / "complete", "access_records", [overcapacity_row])
            (tmp_path / "complete").rename(landing / f"{i}.parquet")
            # Wait twice: the first call may return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    finally:
        query.stop()
    assert collect_sorted_tuples(
        warehouse.table(counts.CAPACITY_ALERTS).read(), "eventos_criticos"
    ) == [(2,)]
    assert session.conf.get("spark.sql.shuffle.partitions") == "50"


def test_duplicates_are_grouped_across_batches(warehouse, landing):
    harness = StreamHarness(warehouse, landing, duplicates.start_duplicate_groups)
    years_later = datetime(2030, 1, 1)
    groups_table = warehouse.table(duplicates.DUPLICATE_GROUPS)
    harness.send([access(), access(placa=None, hora=None), access(placa="aaa-111-a")])
    assert groups_table.read().isEmpty()

    harness.send(
        [
            access(raw_loaded_at=years_later),
            *[access(placa=None, fecha="?", raw_loaded_at=years_later)] * 2,
        ]
    )
    harness.repeat_last_batch()
    assert collect_sorted_tuples(
        groups_table.read(), "placa", "registros", "primer_bronce_id", "ultima_carga"
    ) == [
        (None, 3, 2, years_later),
        ("AAA-111-A", 2, 1, years_later),
    ]


def test_rows_read_per_batch_do_not_grow_with_history(warehouse, landing, monkeypatch):
    monkeypatch.setattr("boomgate.storage.ledger.FAN_IN", 3)
    rows_read = []
    original_sightings_near = duplicates.sightings_near

    def spy_sightings_near(*args):
        rows_read.append((df := original_sightings_near(*args)).count())
        return df

    monkeypatch.setattr(duplicates, "sightings_near", spy_sightings_near)
    for day in range(7):
        rows = [
            access(str(SEVEN_AM + timedelta(days=day)), placa=plate)
            for plate in ("AAA-1", "AAA-1", "BBB-2")
        ]
        write_parquet(landing / f"{day}.parquet", "access_records", rows)
    await_all(
        duplicates.start_duplicate_groups(
            warehouse, str(landing), StreamOptions(files_per_batch=1)
        )
    )

    assert (
        rows_read == [2] * 7
        and warehouse.table(duplicates.DUPLICATE_GROUPS).read().count() == 7
    )
    assert len(list(Path(warehouse.root, duplicates.SIGHTINGS.name).iterdir())) == 3


@pytest.mark.parametrize(
    ("hours", "sizes"), [([0, 1, 2, 5, 6], [3, 0, 2]), ([4, 4], [1, 1]), ([], [0])]
)
def test_split_into_batches_assigns_each_row_once(spark, hours, sizes):
    df = records(spark, [make_delayed_access(SEVEN_AM, hours=delay) for delay in hours])
    assert [
        batch_df.count()
        for batch_df in split_into_batches(df, "raw_loaded_at", "bronce_id", 3)
    ] == sizes
