"""Restore CSV deliveries from an archive table of numbered lines.

Files are split into parts with a fixed number of lines so that no single task processes an entire large file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boomgate.schemas import SOURCE_NAMES
from boomgate.sources.deliveries import FILE_KEY
from boomgate.storage.scratch import materialize

HEADER = ",".join(SOURCE_NAMES.values())
LINES_PER_PART = 100_000


class Archive:
    """Archived deliveries. ``parts`` has one row per file part; ``arrived_at`` is the file's earliest delivery time."""

    def __init__(self, lines: DataFrame, lines_per_part: int = LINES_PER_PART):
        self._lines = lines.withColumn("part", F.expr(f"line_no DIV {lines_per_part}"))
        file_window = Window.partitionBy("source_file")
        self.parts = materialize(
            self._lines.groupBy(*FILE_KEY)
            .agg(F.min("delivered_at").alias("delivered_at"))
            .select(
                *FILE_KEY,
                F.min("delivered_at").over(file_window).alias("arrived_at"),
                (F.min("part").over(file_window) == F.col("part")).alias("has_header"),
            )
        )

    def unpack(self, landing_path: str, parts: DataFrame | None = None) -> None:
        """Write all files, or only ``parts``, to a landing directory. Add a header to each part after a file's first."""
        lines = self._lines.select(*FILE_KEY, "line_no", "line_text")
        if parts is None:
            parts = self.parts
        else:
            lines = lines.join(parts, FILE_KEY, "left_semi")
        headers = parts.filter("NOT has_header").select(
            *FILE_KEY, F.lit(HEADER).alias("line_text")
        )
        (
            lines.unionByName(headers, allowMissingColumns=True)
            .repartition(*FILE_KEY)
            .sortWithinPartitions(*FILE_KEY, F.asc_nulls_first("line_no"))
            .drop("line_no")
            .write.mode("append")
            .partitionBy(*FILE_KEY)
            .text(landing_path)
        )
