"""A recoverable commit protocol that publishes staged files by moving them.

Every write goes to a staging directory first, so a failed write leaves its table unchanged. The moves that commit
it are recorded in a write-ahead journal, which is cleared afterwards. While moves are pending, reads of the table
fail and the next writer completes them. There are no locks or snapshots: a table supports one writer at a time.

Replaced files are deleted only if this process wrote them. All others are archived under ``retired`` in the
warehouse, where nothing reads them, until the warehouse owner clears that directory.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from boomgate.functions.calendar import utc_now
from boomgate.storage.files import Location, ManagedFolder

# Live files committed by this process. Spark gives every file it writes a unique name.
_published: set[str] = set()


class Transaction:
    """File moves that are committed together. Target paths are relative to the warehouse root."""

    def __init__(self, staging_dir: ManagedFolder):
        self._staging = staging_dir
        self._numbers = count()
        self.moves: list[tuple[str | None, str]] = []

    def new_folder(self) -> str:
        return f"{self._staging.path}/{next(self._numbers)}"

    def put(self, staging_path: str, target_path: str) -> None:
        """Register a staged file or directory to replace ``target_path`` on commit."""
        self.moves.append((staging_path, target_path))

    def retire(self, target_path: str) -> None:
        self.moves.append((None, target_path))


class Journal:
    """A write-ahead journal for one table, or for a group of tables that are committed together."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._root = root
        self._folder = f"{root}/journal/{name}"
        self.path = f"{self._folder}/unfinished"

    def is_clear(self) -> bool:
        return not self._at(self.path).read_text()

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction, and commit its staged writes if the block exits without an error."""
        self.recover()
        staging_dir = ManagedFolder(self._spark, self._folder)
        txn = Transaction(staging_dir)
        try:
            yield txn
        except Exception:
            staging_dir.remove()
            raise
        self._at(self.path).write_text(json.dumps(txn.moves) + "\n")
        self._apply(txn.moves, txn.new_folder())
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted commit. A truncated journal entry is discarded, as no move had started yet."""
        if entry := self._at(self.path).read_text():
            self._apply(json.loads(entry) if entry.endswith("\n") else [])

    def _apply(
        self, moves: list[tuple[str | None, str]], trash_dir: str | None = None
    ) -> None:
        archive_dir = f"{self._root}/retired/{utc_now():%Y%m%dT%H%M%S.%f}"
        for staging_path, target_path in moves:
            if staging_path and not self._at(staging_path).exists():
                continue
            target = self._at(f"{self._root}/{target_path}")
            if target.exists():
                replaced_files = self._files(target)
                target.move_to(
                    f"{trash_dir if trash_dir and replaced_files <= _published else archive_dir}/{target_path}"
                )
                _published.difference_update(replaced_files)
            if staging_path:
                self._at(staging_path).move_to(target.path)
                if trash_dir:
                    _published.update(self._files(target))
        self._at(self.path).write_text("")

    def _at(self, path: str) -> Location:
        return Location(self._spark, path)

    @staticmethod
    def _files(location: Location) -> set[str]:
        is_file = location.path.endswith(".parquet")
        return (
            {location.path}
            if is_file
            else {f"{location.path}/{name}" for name in location.parquet_files()}
        )
