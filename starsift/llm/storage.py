"""Materialize intermediate tables in shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import scratch_folder, settings
from starsift.sources.folders import Folder, TempDirectories, temporary_folder

# A materialized table's shuffle files are never read again, so delete them without waiting for Spark's cleaner.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and return a DataFrame that reads from it."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a table that an operator's result depends on. It is deleted at process exit."""
    temp_dirs = TempDirectories()
    folder = temp_dirs.claim(
        Folder(df.sparkSession, scratch_folder(df.sparkSession, purpose))
    )
    try:
        return store(df, folder.path)
    finally:
        temp_dirs.remove_at_exit(folder)


def load_or_compute(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Load the table in ``folder``, computing it if missing. Output is staged and moved there once complete."""
    if not folder.exists():
        temp_dirs = TempDirectories()
        staging_folder = temp_dirs.claim(
            Folder(folder.spark, f"{folder.path}-draft-{uuid.uuid4().hex}")
        )
        try:
            store(compute(), staging_folder.path)
            temp_dirs.move(staging_folder, folder)
        finally:
            temp_dirs.remove(staging_folder)
    return folder.spark.read.parquet(folder.path)


class Workspace:
    """A scratch directory for intermediate tables that are needed only while an operator runs."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._tables = 0

    def path(self, name: str) -> str:
        self._tables += 1
        return (self._folder / f"{self._tables}-{name}").path

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return store(df, self.path(name))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a new workspace and delete it on exit. Use ``keep`` for tables that must outlive it."""
    with temporary_folder(spark, purpose) as folder:
        yield Workspace(folder)
