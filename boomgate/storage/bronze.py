"""The bronze layer: an append-only series of numbered loads.

One Spark job stages a load's documents and quarantined lines. They are committed together with the load's file
manifest entries, so a load that fails before the commit has no effect and the next load picks up its files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boomgate.functions.calendar import utc_now, wall_clock
from boomgate.schemas import BRONZE_SCHEMA
from boomgate.session import read_with_settings
from boomgate.storage.files import Location
from boomgate.storage.table import Partitioning, Table, TableSpec

LOAD_PARTITIONING = Partitioning("load_id", "load_id")
DOCUMENTS_SPEC = TableSpec(
    "bronze/quarantined=false",
    BRONZE_SCHEMA,
    partitioning=LOAD_PARTITIONING,
    sorted_by=("bronce_id",),
    group="bronze",
)
QUARANTINE_SPEC = TableSpec(
    "bronze/quarantined=true",
    BRONZE_SCHEMA,
    partitioning=LOAD_PARTITIONING,
    group="bronze",
)
MANIFEST_SPEC = TableSpec(
    "bronze_files",
    {
        "source_file": "string",
        "part": "string",
        **dict.fromkeys(("loaded", "quarantined", "last_id"), "bigint"),
        "load_id": "int",
    },
    group="bronze",
)
PARSING_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class LoadResult:
    """The ID and row counts of one bronze load."""

    load_id: int
    loaded: int
    quarantined: int


class BronzeStore:
    """Stores documents and quarantined lines, both partitioned by load, and the manifest of loaded files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self._root = spark, root
        self.documents = Table(spark, root, DOCUMENTS_SPEC)
        self._quarantine = Table(spark, root, QUARANTINE_SPEC)
        self._manifest = Table(spark, root, MANIFEST_SPEC)

    def read(self) -> DataFrame:
        """Read the documents from all loads."""
        return self.documents.read()

    def read_for_parsing(self, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the documents from all or selected loads, using several tasks per core and no shuffle.

        Documents are small on disk but expensive to parse. Spark defaults to one task per core, often plus one for
        the remainder, which would leave most cores idle while the last task finishes.
        """
        read_conf = {
            "spark.sql.files.minPartitionNum": PARSING_TASKS_PER_CORE
            * self.spark.sparkContext.defaultParallelism
        }
        return read_with_settings(
            self.spark,
            read_conf,
            lambda session: Table(session, self._root, DOCUMENTS_SPEC).read(load_ids),
        )

    def quarantined_lines(self) -> DataFrame:
        """Return the malformed CSV lines exactly as they were received."""
        quarantined_df = self._quarantine.read()
        return quarantined_df.select(
            "source_file",
            F.col("raw_record").alias("line_text"),
            "raw_loaded_at",
            "load_id",
        )

    def files(self) -> DataFrame:
        """Return the manifest: one row per loaded file or file part, with its row counts."""
        return self._manifest.read()

    def last_load(self) -> int:
        """Return the latest load ID. Load IDs are consecutive and start at 1."""
        return self._highest()[0]

    def load(self, documents_df: DataFrame) -> LoadResult:
        """Append the output of ``sources.deliveries.to_documents``, assigning new row IDs.

        IDs increase across loads but have gaps, because each task numbers its rows independently.
        """
        last_load_id, last_row_id = self._highest()
        lineage_columns = {
            "bronce_id": F.monotonically_increasing_id() + last_row_id + 1,
            "raw_loaded_at": wall_clock(utc_now()),
        }
        return self._append(documents_df.withColumns(lineage_columns), last_load_id + 1)

    def adopt(self, documents_df: DataFrame) -> LoadResult:
        """Import rows from another bronze table, preserving their IDs and load timestamps."""
        imported_df = documents_df.withColumns(
            {"part": F.lit(""), "quarantined": F.lit(False)}
        )
        return self._append(imported_df, self.last_load() + 1)

    def remove_files(self, source_files_df: DataFrame) -> None:
        """Delete all rows of each ``source_file``. The files stay in the manifest, so they aren't reloaded."""
        with self.documents.journal.change() as txn:
            for table in (self.documents, self._quarantine):
                table.remove(source_files_df.select("source_file"), change=txn)

    def _highest(self) -> tuple[int, int]:
        self._manifest.recover()
        if not self._manifest.exists():
            return 0, 0
        return tuple(self.files().agg(F.max("load_id"), F.max("last_id")).first())

    def _append(self, df: DataFrame, load_id: int) -> LoadResult:
        df = df.select(*BRONZE_SCHEMA, "part", "quarantined")
        observation = Observation()
        with self.documents.journal.change() as txn:
            staging_path = txn.new_folder()
            df.write.parquet(staging_path, partitionBy="quarantined")
            partition_dirs = [
                name
                for name in Location(self.spark, staging_path).names()
                if name.startswith("quarantined=")
            ]
            if not partition_dirs:
                return LoadResult(load_id - 1, 0, 0)
            for partition_dir in partition_dirs:
                txn.put(
                    f"{staging_path}/{partition_dir}",
                    f"bronze/{partition_dir}/load_id={load_id}",
                )
            # Count the written rows rather than the input, so that task retries don't distort the counts.
            grouped_by_file = (
                self.spark.read.schema(df.schema)
                .parquet(staging_path)
                .groupBy("source_file", "part")
            )
            manifest_df = grouped_by_file.agg(
                F.count_if(~F.col("quarantined")).alias("loaded"),
                F.count_if("quarantined").alias("quarantined"),
                F.max("bronce_id").alias("last_id"),
                F.lit(load_id).alias("load_id"),
            )
            metrics = [F.sum(name).alias(name) for name in ("loaded", "quarantined")]
            self._manifest.append(
                manifest_df.observe(observation, *metrics), change=txn
            )
        self._manifest.pack()
        return LoadResult(load_id, **observation.get)
