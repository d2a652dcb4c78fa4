"""Intermediate results stored in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from boomgate.storage.files import ManagedFolder

T = TypeVar("T")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


class Scratch:
    """A private temporary directory inside the shared checkpoint directory.

    It is deleted at the end of a ``with`` block. Without one, it is deleted on application exit, so
    DataFrames that read from it stay usable for the rest of the session.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, shared_folder(spark))
        self._folder.remove_at_exit()
        self._finished: dict[str, Any] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` to Parquet, giving later steps column pruning, truncated lineage and accurate size stats."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def once(self, step_name: str, compute: Callable[[], T]) -> T:
        """Return a step's cached result, computing it only if it hasn't yet completed in this scratch space."""
        if step_name not in self._finished:
            self._finished[step_name] = compute()
        return self._finished[step_name]


class StageCheckpoints:
    """Scratch space shared across a stage's attempts, so that a retry can skip completed steps."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._retrying = False
        self._scratch: Scratch | None = None

    @contextmanager
    def retrying(self) -> Iterator[None]:
        """Within this block, keep a failed attempt's scratch space for the retry, which must use the same input."""
        self._retrying = True
        try:
            yield
        finally:
            self._retrying = False
            self._discard()

    @contextmanager
    def scratch(self) -> Iterator[Scratch]:
        """Yield the scratch space for one attempt. It is deleted on success, or when no retry can follow."""
        self._scratch = self._scratch or Scratch(self._spark)
        try:
            yield self._scratch
            self._discard()
        finally:
            if not self._retrying:
                self._discard()

    def _discard(self) -> None:
        scratch, self._scratch = self._scratch, None
        if scratch:
            scratch.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``Scratch.materialize``, keeping it readable until the application exits."""
    return Scratch(df.sparkSession).materialize(df)
