"""Directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starsift.session import scratch_folder

# Spark writes this file last, so its presence means the directory is complete.
SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path wrapper with the file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _hadoop(self) -> tuple:
        """The Hadoop ``Path`` class and this path's ``FileSystem``. Lookups are expensive, so children reuse them."""
        if self._parent:
            return self._parent._hadoop
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return path_class, path_class(self.path).getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @cached_property
    def _located(self) -> tuple:
        path_class, fs = self._hadoop
        return fs, path_class(self.path)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        fs, hadoop_path = self._located
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._located
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        fs, hadoop_path = self._located
        return fs.isFile(hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        fs, hadoop_path = self._located
        if not fs.exists(hadoop_path):
            return []
        try:
            statuses = fs.listStatus(hadoop_path)
        except Py4JJavaError as error:
            # Another process moved or deleted the directory after the existence check.
            if (
                error.java_exception.getClass().getName()
                == "java.io.FileNotFoundException"
            ):
                return []
            raise
        # Fetch the paths from the JVM as one string; a Py4J call per path would take seconds in a large directory.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def data_names(self) -> list[str]:
        """List entry names, excluding the hidden and metadata entries that table readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def extent(self) -> tuple[int, int]:
        """Return the directory's file count and total size in bytes."""
        fs, hadoop_path = self._located
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def size(self) -> int:
        return self.extent()[1]

    def rename(self, target: "Folder", missing_ok: bool = False) -> None:
        """Rename to ``target``, which must not exist. Atomic if the file system supports it.

        With ``missing_ok``, a missing source is not an error, as another process may have moved it first.
        """
        fs, hadoop_path = self._located
        try:
            if target.exists() or not fs.rename(hadoop_path, target._located[1]):
                raise OSError(f"cannot rename {self.path} to {target.path}")
        except (OSError, Py4JJavaError):
            if not missing_ok or self.exists():
                raise

    def modified(self) -> int | None:
        """Return when an entry was last added or removed, in Unix milliseconds, or None if the directory is missing."""
        fs, hadoop_path = self._located
        return (
            fs.getFileStatus(hadoop_path).getModificationTime()
            if fs.exists(hadoop_path)
            else None
        )

    def set_modified(self, unix_seconds: float) -> None:
        fs, hadoop_path = self._located
        fs.setTimes(hadoop_path, int(unix_seconds * 1000), -1)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not exist yet."""
        fs, hadoop_path = self._located
        with closing(fs.create(hadoop_path, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        fs, hadoop_path = self._located
        with closing(fs.open(hadoop_path)) as file:
            return bytes(file.readAllBytes()).decode()

    def create(self) -> None:
        fs, hadoop_path = self._located
        fs.mkdirs(hadoop_path)

    def is_marked(self, marker: str = SUCCESS_MARKER) -> bool:
        return (self / marker).exists()

    def mark(self, marker: str = SUCCESS_MARKER) -> None:
        """Create an empty marker file. Clusters can be configured not to write Spark's own success marker."""
        fs, hadoop_path = (self / marker)._located
        fs.createNewFile(hadoop_path)


@dataclass(frozen=True)
class NumberedDirectories:
    """The ``<label>=N`` subdirectories of a root directory, where N is an integer."""

    root: Folder
    label: str

    def __getitem__(self, number: int) -> Folder:
        return self.root / f"{self.label}={number}"

    def numbers(self) -> list[int]:
        """Return all numbers in use in ascending order, including those of incomplete directories."""
        parts = (name.partition("=") for name in self.root.names())
        return sorted(
            int(n)
            for label, _, n in parts
            if label == self.label and n.removeprefix("-").isdigit()
        )

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest number, optionally below ``before``, whose directory is complete."""
        candidates = (
            n for n in reversed(self.numbers()) if before is None or n < before
        )
        return next((n for n in candidates if self[n].is_marked()), None)

    def unused(self, start: int = 1) -> int:
        """Return the number after the highest one in use, or ``start`` if there are none."""
        return max(self.numbers(), default=start - 1) + 1


class TempDirectories:
    """Tracks temporary directories created by this process. Untracked directories are never deleted."""

    def __init__(self) -> None:
        self._created: dict[str, tuple[int, Folder]] = {}

    def claim(self, folder: Folder, age: int = 0) -> Folder:
        """Note a folder that is about to be written. One that already exists is not ours."""
        if not folder.exists():
            self._created[folder.path] = (age, folder)
        return folder

    def move(self, folder: Folder, target: Folder) -> None:
        """Rename a tracked directory, atomically if the file system supports it."""
        age, _ = self._created[folder.path]
        folder.rename(target)
        del self._created[folder.path]
        self._created[target.path] = (age, target)

    def remove(self, folder: Folder) -> None:
        """Delete the directory if it is tracked."""
        if self._created.pop(folder.path, None):
            fs, hadoop_path = folder._located
            fs.delete(hadoop_path, True)

    def remove_at_exit(self, folder: Folder) -> None:
        """Schedule the directory for deletion on exit if it is tracked."""
        if self._created.pop(folder.path, None):
            fs, hadoop_path = folder._located
            fs.deleteOnExit(hadoop_path)

    def remove_before(self, age: int) -> None:
        for folder_age, folder in list(self._created.values()):
            if folder_age < age:
                self.remove(folder)


class StagingDirectory:
    """Stages output in a hidden ``folder`` so that ``target`` can be published atomically."""

    def __init__(self, target: Folder):
        self._target = target
        self._own = TempDirectories()
        staging_dir = Folder(
            target.spark,
            f"{target.path.rpartition('/')[0]}/_drafts/{uuid.uuid4().hex}",
            target,
        )
        # Where rename is implemented as a copy, an interruption can leave a partial target. Overwrite it in place.
        self.folder = target if target.exists() else self._own.claim(staging_dir)

    def publish(self) -> None:
        self.folder.mark()
        if self.folder is not self._target:
            self._own.move(self.folder, self._target)

    def discard(self) -> None:
        self._own.remove(self.folder)


@contextmanager
def drafted(target: Folder) -> Iterator[StagingDirectory]:
    """Yield a staging directory for a target that is not yet complete. It is discarded on exit unless published."""
    staging = StagingDirectory(target)
    try:
        yield staging
    finally:
        staging.discard()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Yield a new path under the shared scratch directory and delete it on exit."""
    temp_dirs = TempDirectories()
    folder = temp_dirs.claim(Folder(spark, scratch_folder(spark, purpose)))
    try:
        yield folder
    finally:
        temp_dirs.remove(folder)
