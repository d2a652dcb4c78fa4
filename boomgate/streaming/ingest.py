"""Streaming ingestion into bronze and silver. All of these streams are stateless."""

import logging
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boomgate.jobs.extract import load_files
from boomgate.jobs.transform import add_documents, clean_documents
from boomgate.schemas import CLEANED_SCHEMA, LINEAGE_SCHEMA
from boomgate.sources import deliveries
from boomgate.storage.table import TableSpec
from boomgate.storage.warehouse import Warehouse
from boomgate.streaming.runner import (
    StreamOptions,
    file_stream,
    read_landing_stream,
    start,
)

logger = logging.getLogger(__name__)

STREAMED_SILVER = TableSpec(
    "streamed_silver", {**CLEANED_SCHEMA, **LINEAGE_SCHEMA, "readable": "boolean"}
)


def start_bronze_ingest(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Load CSV files into bronze as they land, one bronze load per batch.

    The stream source is the file listing. Files already in the bronze manifest are never opened, which covers both
    replayed batches and files loaded earlier by the batch extract. Files skipped because of their name are logged.
    """
    spark, batch_counter = warehouse.spark, count()
    deliveries.require_landing(spark, landing)

    def load_batch(files: DataFrame, _: int) -> None:
        # An availableNow stream only processes the files present at startup, so one listing covers all batches.
        should_list_hidden = pace.every or next(batch_counter) == 0
        load_files(
            warehouse,
            files,
            (
                deliveries.list_hidden_entries(spark, landing)
                if should_list_hidden
                else ()
            ),
        )

    landed_files = deliveries.list_landed_files(
        spark, landing, deliveries.CSV_PATTERNS, partial(file_stream, pace=pace)
    )
    return [
        start(
            landed_files.writeStream.foreachBatch(load_batch),
            warehouse,
            "bronze_ingest",
            pace,
        )
    ]


def start_silver_table(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Incrementally update the main silver table from bronze documents, including duplicate flags.

    This replaces the batch transform, and gold can be loaded between its runs. Unreadable documents are recorded
    in their own table, and each batch logs their count.
    """

    def load_batch(documents: DataFrame, batch_id: int) -> None:
        counts, added_count = add_documents(warehouse, documents)
        logger.info(
            "Batch %d added %d accesses and set %d documents aside",
            batch_id,
            added_count,
            counts["dropped"],
        )

    documents = read_landing_stream(warehouse.spark, landing, "bronze_documents", pace)
    return [
        start(
            documents.writeStream.foreachBatch(load_batch),
            warehouse,
            "silver_table",
            pace,
        )
    ]


def start_silver_clean(
    warehouse: Warehouse, landing: str, pace: StreamOptions = StreamOptions()
) -> list[StreamingQuery]:
    """Parse, clean and validate bronze documents as they land. Duplicates are not flagged, as that needs a shuffle.

    Each batch reports its unreadable document count as an observed metric in the query progress.
    """
    cleaned_df = clean_documents(
        read_landing_stream(warehouse.spark, landing, "bronze_documents", pace)
    )
    observed_df = cleaned_df.observe(
        "documents", F.count_if(~F.col("readable")).alias("unreadable")
    )
    writer = observed_df.writeStream.format("parquet").partitionBy("readable")
    return [
        start(
            writer.option("path", warehouse.table(STREAMED_SILVER).path),
            warehouse,
            "silver_clean",
            pace,
        )
    ]


def streamed_silver(warehouse: Warehouse) -> DataFrame:
    """Read the accesses written by the silver stream so far."""
    return (
        warehouse.table(STREAMED_SILVER)
        .read()
        .filter("readable")
        .select(*CLEANED_SCHEMA)
    )


def read_streamed_unreadable_documents(warehouse: Warehouse) -> DataFrame:
    """Read the lineage of the documents that the silver stream quarantined as unreadable."""
    return (
        warehouse.table(STREAMED_SILVER)
        .read()
        .filter("NOT readable")
        .select(*LINEAGE_SCHEMA)
    )
