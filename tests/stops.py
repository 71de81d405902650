"""Fault injection for table writes, at the points where rows could be lost or duplicated."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from starsift.sources.folders import Folder
from starsift.sources.partitions import PartitionedTable

FAILURE_POINTS = ("half written", "partition dropped", "overwritten")


@contextmanager
def stopped(moment: str) -> Iterator[None]:
    """Inject a failure into the enclosed table write and assert that it raises InterruptedError.

    `moment` selects the failure point: with the new rows partially written, during Spark's commit, or just after it.
    """
    original_overwrite = PartitionedTable._overwrite

    def simulate_partial_write(folder: Folder) -> None:
        for file in (
            Path(folder.path, "_SUCCESS"),
            next(Path(folder.path).rglob("*.parquet")),
        ):
            file.unlink()
        raise InterruptedError

    def interrupt_overwrite(table: PartitionedTable, df) -> None:
        if moment == "partition dropped":
            shutil.rmtree(Path(table.folder.path, Path(df.inputFiles()[0]).parent.name))
        else:
            original_overwrite(table, df)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        if moment == "half written":
            monkeypatch.setattr(Folder, "mark", simulate_partial_write)
        else:
            monkeypatch.setattr(PartitionedTable, "_overwrite", interrupt_overwrite)
        yield
