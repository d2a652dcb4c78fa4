"""Progress markers persisted between jobs, such as the last load processed into silver."""

from pyspark.sql import SparkSession

from boomgate.storage.files import Location


class Bookmark:
    """An integer stored in a single file. The value is unknown if the file is missing or only partially written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def get(self) -> int | None:
        """Return the stored value, or None if unknown, in which case the caller must not assume any prior progress."""
        text = Location(self._spark, self._path).read_text()
        return int(text) if text.endswith("\n") else None

    def set(self, value: int | None) -> None:
        Location(self._spark, self._path).write_text(
            "" if value is None else f"{value}\n"
        )
