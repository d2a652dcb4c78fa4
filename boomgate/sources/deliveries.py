"""Read CSV files delivered by the guard terminals.

A landing directory contains standalone files at any depth. A delivery too large for one file may instead be a
partitioned directory ``source_file=NAME`` with one file in each subdirectory ``part=0``, ``part=1`` and so on.
Every file begins with a header line. Records never span lines, so Spark can split large files.
"""

from collections.abc import Callable, Iterator, Sequence
from fnmatch import translate
from posixpath import basename

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from boomgate.functions.cleaning import parse_date, parse_integer
from boomgate.functions.text import matches, percent_decode, strip
from boomgate.schemas import RAW_SCHEMA, RAW_FIELDS, SOURCE_NAMES, to_ddl
from boomgate.session import read_with_settings
from boomgate.storage.files import Location, escape_glob

FILE_KEY = ["source_file", "part"]
CSV_PATTERNS = ("*.csv", "*.csv.gz", "*.csv.bz2")

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = (
    f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{0,{len(RAW_FIELDS) - 1}}}"
)

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LISTING_TASKS_PER_CORE = 2


def require_landing(spark: SparkSession, landing_path: str) -> None:
    """Raise if the landing path is missing, so that a mistyped path is not treated as a run with no new data."""
    if not Location(spark, landing_path).exists():
        raise FileNotFoundError(f"No CSV file or landing folder at {landing_path}")


def _file_key() -> list[Column]:
    """Derive ``source_file`` and ``part`` from a row's file metadata. ``part`` is empty for standalone files."""
    path_suffix = F.substring_index("_metadata.file_path", "/", -3)
    source_dir = F.substring_index(path_suffix, "/", 1)
    part = F.substring_index(F.substring_index(path_suffix, "/", 2), "=", -1)
    is_partitioned = source_dir.startswith("source_file=")

    # Partition values are percent-encoded twice: once by the writer and again in the file URI.
    encoded_name = F.substring_index(source_dir, "=", -1)
    file_name = (
        F.when(~is_partitioned, percent_decode(F.col("_metadata.file_name")))
        .when(encoded_name.contains("%"), percent_decode(percent_decode(encoded_name)))
        .when(encoded_name == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(encoded_name)
    )
    return [
        file_name.alias("source_file"),
        F.when(is_partitioned, part).otherwise("").alias("part"),
    ]


def _bulk_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap listing parallelism. Spark's default of one task per path costs far more than the listing."""
    num_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}


def list_landed_files(
    spark: SparkSession,
    landing_path: str,
    patterns: Sequence[str],
    reader_factory: Callable[
        [SparkSession], DataFrameReader | DataStreamReader
    ] = lambda session: session.read,
) -> DataFrame:
    """List each file's ``path`` and key without opening it. A streaming reader produces a streaming DataFrame.

    ``wanted`` is true for standalone files whose name matches a pattern (case-insensitive) and for all delivery parts.
    """

    def read_listing(session: SparkSession) -> DataFrame:
        reader = (
            reader_factory(session)
            .format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return reader.load(escape_glob(landing_path)).select("path", *_file_key())

    # Only file names are read, so one task per core is enough regardless of file size.
    files = read_with_settings(
        spark,
        _bulk_listing_settings(spark) | {"spark.sql.files.maxPartitionBytes": 2**60},
        read_listing,
    )
    matches_pattern = F.col("source_file").rlike(
        f"(?i)^(?:{'|'.join(map(translate, patterns))})"
    )
    return files.withColumn("wanted", matches_pattern | (F.col("part") != ""))


def list_hidden_entries(spark: SparkSession, landing_path: str) -> list[str]:
    """List files and directories that Spark skips for their ``_`` or ``.`` prefix, excluding Hadoop marker files."""
    location = Location(spark, landing_path)
    pattern = "*"
    hidden_paths = (
        [landing_path]
        if basename(landing_path).startswith(("_", ".")) and not location.glob("*")
        else []
    )
    while entries := location.glob(pattern):
        hidden_paths += [
            f"{landing_path}/{entry}"
            for entry in entries
            if basename(entry).startswith(("_", "."))
        ]
        pattern = f"[!_.]*/{pattern}"
    return [path for path in hidden_paths if not path.endswith(("/_SUCCESS", ".crc"))]


def _is_block_start(block: Column) -> Column:
    """Flag the first row that a task reads from each file block.

    No built-in function can do this without a shuffle or a second scan, and the CSV reader's header option also
    drops lines of control characters. Only a hash of the block ID is sent to Python; the lines stay in the JVM.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(
                np.concatenate([[values[0] != previous], values[1:] != values[:-1]])
            )
            previous = values[-1]

    return differs_from_previous.asNondeterministic()(F.xxhash64(block))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read data lines with their file key, skipping each file's header and lines that are empty or only spaces."""
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    block = F.struct("_metadata.file_path", "_metadata.file_block_start")

    def read_text(session: SparkSession) -> DataFrame:
        return session.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            *_file_key(),
            line_without_cr.alias("line"),
            (_is_block_start(block) & (F.col("_metadata.file_block_start") == 0)).alias(
                "is_header"
            ),
        )

    lines = read_with_settings(spark, _bulk_listing_settings(spark), read_text)
    return lines.filter("NOT is_header AND trim(line) <> ''").drop("is_header")


def to_documents(lines: DataFrame) -> DataFrame:
    """Convert each CSV line to a JSON document, omitting null fields, and extract its year and date.

    Short lines are padded with nulls. A line with too many fields or a misplaced quote can't be parsed
    reliably, so it is flagged ``quarantined`` and stored unchanged in ``raw_record``.
    """
    line, record = F.col("line"), F.col("record")
    # Fast path: most lines have no quotes, so it is enough to check that no comma follows the last field.
    is_well_formed = F.when(
        line.contains('"'), matches(line, _WELL_FORMED_LINE)
    ).otherwise(F.substring_index(line, ",", len(RAW_FIELDS)) == line)
    # Prepend a dummy field so that the parser doesn't strip a byte-order mark from the first line of each task.
    fields = F.from_csv(
        F.concat(F.lit("0,"), line),
        f"filler int, {to_ddl(RAW_SCHEMA)}",
        {"escape": '"', "lineSep": "\n"},
    )
    document = F.struct(
        *[record[field].alias(key) for field, key in SOURCE_NAMES.items()]
    )
    return lines.withColumn("record", F.when(is_well_formed, fields)).select(
        *FILE_KEY,
        record.isNull().alias("quarantined"),
        parse_integer(record.anio).alias("anio"),
        parse_date(strip(record.fecha)).alias("fecha"),
        F.when(record.isNull(), line)
        .otherwise(F.to_json(document, {"ignoreNullFields": "true"}))
        .alias("raw_record"),
    )
