"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob wildcards."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List the names in this directory, or return an empty list if it doesn't exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def glob(self, pattern: str) -> list[str]:
        """List matching paths relative to this directory. They are fetched from the JVM as a single string."""
        statuses = self._fs.globStatus(
            self._as_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # The format is "{path,path}". Names may contain commas, but not the directory's full path, so split on that.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(
            f",{self._fs.makeQualified(self._path).toString()}/"
        )[1:]

    def parquet_files(self) -> list[str]:
        """List the data files of a table with at most one partition level."""
        return [*self.glob("*.parquet"), *self.glob("*=*/*.parquet")]

    def move_to(self, path: str) -> None:
        """Rename within one file system, creating parent directories. The target must not exist."""
        target = self._as_path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"Can't move {self.path} to {path}")

    def read_text(self) -> str:
        """Read a small text file, or return an empty string if it doesn't exist."""
        if not self.exists():
            return ""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A uniquely named directory created by this object. The library never deletes any other directory."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/boomgate-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
