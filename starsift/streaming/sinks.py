"""Idempotent streaming sinks: replaying a batch leaves the output unchanged."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.frames import conform_to_schema
from starsift.sources.folders import Folder, NumberedDirectories, TempDirectories
from starsift.sources.tables import read_folders

# Retain superseded results for this many batches so that in-flight reads can finish.
_GRACE_BATCHES = 60


def _write_once(rows: DataFrame, folder: Folder) -> bool:
    """Write the rows unless the directory is already marked complete. Return whether they were written."""
    if folder.is_marked():
        return False
    rows.write.mode("overwrite").parquet(folder.path)
    folder.mark()
    return True


class RunningResult:
    """A result that a stream updates incrementally and that other processes can read at any time.

    Each batch writes only its own delta (a part), so write cost does not grow with the result. ``fold``
    merges the parts on read. Once ``max_parts`` have accumulated, they are compacted into a snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        max_parts: int = 20,
    ):
        self._spark = spark
        self._schema = schema
        self._fold = fold
        self._max_parts = max_parts
        self._snapshots = NumberedDirectories(Folder(spark, path), "snapshot")
        self._parts = NumberedDirectories(Folder(spark, path), "part")
        self._own = TempDirectories()

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Write a full snapshot of the result as of this batch."""
        self._write(rows, self._snapshots[batch_no], batch_no)
        previous_snapshot_no = self._snapshots.latest(before=batch_no)
        if previous_snapshot_no is not None:
            self._own.remove_before(
                min(previous_snapshot_no, batch_no - _GRACE_BATCHES)
            )

    def add(self, rows: DataFrame, batch_no: int) -> None:
        """Write this batch's delta, compacting into a snapshot once ``max_parts`` is reached."""
        existing_dirs = self._current(before=batch_no)
        if len(existing_dirs) + 1 < self._max_parts:
            self._write(rows, self._parts[batch_no], batch_no)
        else:
            combined_df = self._read(existing_dirs).union(
                conform_to_schema(rows, self._schema)
            )
            self.replace(self._fold(combined_df), batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the result as of the latest committed batch, or the latest one earlier than ``before``."""
        return self._fold(self._read(self._current(before)))

    def _write(self, rows: DataFrame, folder: Folder, batch_no: int) -> None:
        if not _write_once(
            conform_to_schema(rows, self._schema), self._own.claim(folder, age=batch_no)
        ):
            # The batch is already written, but a stateful query only updates its state if the rows are evaluated.
            rows.write.format("noop").mode("overwrite").save()

    def _current(self, before: int | None) -> list[Folder]:
        snapshot_no = self._snapshots.latest(before)
        newer_parts = [
            self._parts[n]
            for n in self._parts.numbers()
            if (snapshot_no is None or n > snapshot_no)
            and (before is None or n < before)
        ]
        committed_parts = [part for part in newer_parts if part.is_marked()]
        return (
            committed_parts
            if snapshot_no is None
            else [self._snapshots[snapshot_no], *committed_parts]
        )

    def _read(self, folders: list[Folder]) -> DataFrame:
        return read_folders(self._spark, folders, self._schema)
