"""Hive-style partitioned tables that any program can read directly.

The table directory contains only the current rows. Updates use Spark's dynamic partition overwrite,
which leaves other partitions untouched. Spark deletes a partition just before moving its replacement
into place, so new rows are first staged in a write-ahead journal, ``<table>.journal``, and the next
writer completes any interrupted change.

Only one writer at a time is supported. ``read`` returns all rows at any point during a change; a program
that lists the directory itself can miss a partition while it is being replaced.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starsift.frames import conform_to_schema, create_empty_df
from starsift.sources.folders import Folder, NumberedDirectories, TempDirectories
from starsift.sources.tables import TableFormat, read_table

READ_ATTEMPTS = 10

_APPLIED = "_APPLIED"
# Partition markers describe the partition's current files and are deleted with them on overwrite.
_COMPACTED = "_COMPACTED"
_COPY_MARKER_PREFIX = "_COPY_OF_"


class PartitionedTable:
    """A table with ``schema``, stored in ``<partition_col>=N`` directories. Compaction sorts files by ``sort_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        sort_col: str,
        table_format: TableFormat,
    ):
        self._spark = spark
        self._schema = schema
        self._format = table_format
        self._column = partition_col
        self._sorted_by = sort_col
        self._stored_schema = f"{schema}, {partition_col} bigint"
        self.folder = Folder(spark, path)
        self.journal = Folder(spark, f"{self.folder.path}.journal", self.folder)
        self._partitions, self._changes = (
            NumberedDirectories(self.folder, partition_col),
            self.journal / "changes",
        )

    def read(self) -> DataFrame:
        """Read the table's current rows. Unpartitioned tables and tables not yet written are also supported.

        A change that is being applied, or was interrupted while being applied, is fully visible. Files are
        listed eagerly, so if a change deletes one before evaluation, the query fails instead of losing rows.
        """
        for _ in range(READ_ATTEMPTS):
            initial_stamp = self._change_stamp()
            try:
                df = self._listed()
            except (PySparkException, Py4JJavaError):
                if self._change_stamp() == initial_stamp:
                    raise
            else:
                if self._change_stamp() == initial_stamp:
                    return df
        raise TimeoutError(f"{self.folder.path} changes faster than it can be listed")

    def summarise(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Eagerly collect the small result of ``aggregate(df)``, retrying if a concurrent change deletes files."""
        for _ in range(READ_ATTEMPTS):
            initial_stamp = self._change_stamp()
            result_df = aggregate(self.read())
            try:
                return self._spark.createDataFrame(
                    result_df.toArrow(), result_df.schema
                )
            except (PySparkException, Py4JJavaError):
                if self._change_stamp() == initial_stamp:
                    raise
        raise TimeoutError(f"{self.folder.path} changes faster than it can be read")

    def partitions(self) -> list[int]:
        return self._partitions.numbers()

    def has_partitions(self) -> bool:
        """Check for any partition on this table's partition column, including those staged by an interrupted change."""
        return any(
            self._waiting(change_dir).numbers()
            for change_dir in self._unfinished_changes()
        ) or bool(self.partitions())

    def is_foreign(self) -> bool:
        """Check whether the table was written with a different layout, which makes it read-only."""
        prefix = f"{self._column}="
        return self.folder.is_file() or any(
            not name.startswith(prefix) for name in self.folder.data_names()
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``transform(df)``, which must preserve every row and pass through unknown columns."""
        if partitions := self._settled_partitions():
            self._replace(transform(self._read(partitions)))

    def compact(self) -> bool:
        """Compact each multi-file partition that is not already compacted. Return False if there are none."""
        partition_dirs = {
            partition: self._partitions[partition]
            for partition in self._settled_partitions()
        }
        to_compact = [
            n
            for n, folder in partition_dirs.items()
            if not folder.is_marked(_COMPACTED) and folder.data_names()[1:]
        ]
        if to_compact:
            df = self._read(to_compact).hint("rebalance", self._column)
            self._replace(df.sortWithinPartitions(self._column, self._sorted_by))
        for partition in to_compact:
            partition_dirs[partition].mark(_COMPACTED)
        return bool(to_compact)

    def copy_to(self, path: str, table_format: TableFormat) -> None:
        """Sync this table to ``path``. Subsequent calls copy only the partitions that changed.

        The source is only read, so its writer can keep running. Raises if the source has a pending change.
        """
        target = PartitionedTable(
            self._spark, path, self._schema, self._column, self._sorted_by, table_format
        )
        self._check_layout()
        if self._unfinished_changes():
            raise RuntimeError(
                f"a change to {self.folder.path} is under way, or was stopped and must be run again"
            )
        if target.is_foreign() or not set(target.partitions()) <= set(
            self.partitions()
        ):
            raise FileExistsError(f"{path} holds another table")
        files_by_partition = {
            partition: sorted(self._partitions[partition].data_names())
            for partition in self.partitions()
        }
        markers = {
            n: _COPY_MARKER_PREFIX + hashlib.sha256(repr(names).encode()).hexdigest()
            for n, names in files_by_partition.items()
            if names
        }
        if stale_partitions := [
            partition
            for partition, marker in markers.items()
            if not target._partitions[partition].is_marked(marker)
        ]:
            target._overwrite(self._read(stale_partitions))
        for partition in stale_partitions:
            target._partitions[partition].mark(markers[partition])

    def _check_layout(self) -> None:
        if self.is_foreign():
            raise ValueError(f"{self.folder.path} is not partitioned by {self._column}")

    def _unfinished_changes(self) -> list[Folder]:
        """Return the pending change, if any: one that is fully staged but not yet fully applied."""
        change_dirs = (self._changes / name for name in self._changes.data_names())
        return [
            change_dir
            for change_dir in change_dirs
            if (change_dir / "rows").is_marked() and not change_dir.is_marked(_APPLIED)
        ]

    def _waiting(self, change_dir: Folder) -> NumberedDirectories:
        return NumberedDirectories(change_dir / "rows", self._column)

    def _change_stamp(self) -> tuple:
        """Return a journal fingerprint that differs whenever a change starts, moves a partition or finishes."""
        applied_changes = {
            name
            for name in self._changes.data_names()
            if (self._changes / name).is_marked(_APPLIED)
        }
        staged_partitions = [
            self._waiting(change_dir).numbers()
            for change_dir in self._unfinished_changes()
        ]
        return applied_changes, staged_partitions, self._changes.modified()

    def _listed(self) -> DataFrame:
        if not (pending_changes := self._unfinished_changes()):
            return read_table(
                self._spark, self.folder.path, self._schema, True, self._format
            )
        staged_dirs = self._waiting(pending_changes[0])
        staged_partitions = staged_dirs.numbers()
        other_partitions = sorted(set(self.partitions()) - set(staged_partitions))
        return conform_to_schema(
            self._read(staged_partitions, staged_dirs).union(
                self._read(other_partitions)
            ),
            self._schema,
        )

    def _prepare(self) -> None:
        """Validate the layout and complete any interrupted change before writing to the table."""
        self._check_layout()
        for change_dir in self._unfinished_changes():
            self._apply(change_dir)

    def _settled_partitions(self) -> list[int]:
        """Complete any interrupted change and return the partitions that are safe to overwrite."""
        self._prepare()
        return self.partitions()

    def _read(
        self,
        partitions: Sequence[int],
        partition_dirs: NumberedDirectories | None = None,
    ) -> DataFrame:
        if not partitions:
            return create_empty_df(self._spark, self._stored_schema)
        partition_dirs = partition_dirs or self._partitions
        reader = self._format.reader(self._spark, self._stored_schema).option(
            "basePath", partition_dirs.root.path
        )
        return reader.load([partition_dirs[partition].path for partition in partitions])

    def _replace(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` through the journal. All-or-nothing, even if interrupted."""
        temp_dirs = TempDirectories()
        change_dir = temp_dirs.claim(self._changes / uuid.uuid4().hex)
        staging_dir = temp_dirs.claim(change_dir / "rows")
        self._writer(df).save(staging_dir.path)
        staging_dir.mark()
        self._apply(change_dir)
        # Delete the staged rows before the applied marker, so partially deleted data is never treated as pending.
        temp_dirs.remove(staging_dir)
        temp_dirs.remove(change_dir)

    def _apply(self, change_dir: Folder) -> None:
        staged_dirs = self._waiting(change_dir)
        existing_partitions = set(self.partitions())
        staged_partitions = staged_dirs.numbers()
        if to_overwrite := [
            partition
            for partition in staged_partitions
            if partition in existing_partitions
        ]:
            self._overwrite(self._read(to_overwrite, staged_dirs))
        self.folder.create()
        for partition in set(staged_partitions) - existing_partitions:
            staged_dirs[partition].rename(self._partitions[partition])
        change_dir.mark(_APPLIED)

    def _overwrite(self, df: DataFrame) -> None:
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.folder.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._format.writer(
            conform_to_schema(df, self._stored_schema)
        ).partitionBy(self._column)
