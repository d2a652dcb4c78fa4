"""Helpers for reading, starting and awaiting streams.

Every stream stores its checkpoint in the warehouse and resumes from it on restart. Spark may then
replay the last batch, so all sinks in this package are idempotent.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from boomgate.schemas import to_ddl
from boomgate.sources.datasets import DATASET_SCHEMAS
from boomgate.sources.deliveries import list_hidden_entries
from boomgate.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# By default Spark skips files a week older than the newest one. A late-arriving file keeps its old mtime when moved.
UNLIMITED_FILE_AGE = "3650000d"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a stream. They do not affect its results."""

    # Trigger interval, such as "1 minute". If None, the stream processes the available data and stops.
    every: str | None = None
    # Maximum number of files per micro-batch when processing a backlog.
    files_per_batch: int = 10_000
    # State that grows only with calendar time needs few partitions, and each partition writes a file per batch.
    state_partitions: int = 4


def file_stream(spark: SparkSession, pace: StreamOptions) -> DataStreamReader:
    return spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=pace.files_per_batch
    )


def read_landing_stream(
    spark: SparkSession, landing: str, dataset: str, pace: StreamOptions
) -> DataFrame:
    """Stream Parquet files from the landing directory, using the schema of the named dataset."""
    for path in list_hidden_entries(spark, landing):
        logger.warning("Not loading %s, because of its name", path)
    return (
        file_stream(spark, pace)
        .schema(to_ddl(DATASET_SCHEMAS[dataset]))
        .parquet(landing)
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, pace: StreamOptions
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/checkpoints/{name}"
    ).start()


def start_aggregation_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    name: str,
    pace: StreamOptions,
) -> StreamingQuery:
    """Start a streaming aggregation with small state, passing each batch's updated rows to ``write_batch``."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    # A stream copies the session config when it starts, so the override is only needed during startup.
    conf = aggregated_df.sparkSession.conf
    with _stream_start_lock:
        original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(_SHUFFLE_PARTITIONS_KEY, pace.state_partitions)
        try:
            return start(writer, warehouse, name, pace)
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
