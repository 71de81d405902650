"""Atomic release and rollback of a set of files.

Each release is a ``version=N`` directory that is immutable once marked ``_SUCCESS``. That marker is
the single commit point, and a ``_WITHDRAWN`` marker rolls it back. The current version is the highest
one that is committed and not withdrawn. Nothing is overwritten or deleted, so a reader can always
finish reading the version it started with.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starsift.sources.folders import Folder, NumberedDirectories

_WITHDRAWN = "_WITHDRAWN"


class ReleaseManager:
    """Manages the versions in a store. Only one process at a time may release or withdraw."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = NumberedDirectories(Folder(spark, path), "version")

    def __getitem__(self, version: int) -> Folder:
        return self._versions[version]

    def standing(self) -> Iterator[int]:
        """Yield the committed versions that have not been withdrawn, newest (current) first."""
        for version in reversed(self._versions.numbers()):
            if self[version].is_marked() and not self[version].is_marked(_WITHDRAWN):
                yield version

    @contextmanager
    def release(self) -> Iterator[int]:
        """Yield a new version whose directory the caller populates. It is committed only if the block succeeds."""
        version = self._versions.unused()
        yield version
        self[version].mark()

    def withdraw(self, version: int) -> None:
        self[version].mark(_WITHDRAWN)
