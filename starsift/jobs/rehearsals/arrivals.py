"""Deliver a stored table incrementally to simulate a streaming source."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from starsift.operators.ordering import number_rows
from starsift.sources.folders import Folder, NumberedDirectories
from starsift.sources.tables import PARQUET, stream_files


def split_by_offset(messages: DataFrame, n_splits: int) -> list[DataFrame]:
    """Split messages into consecutive offset ranges.

    The first and last splits are non-empty if there are at least two distinct offsets.
    """
    offset = col("message_offset")
    min_offset, max_offset = messages.agg(F.min(offset), F.max(offset)).first()
    if min_offset is None:
        return [messages] * n_splits
    bounds = [
        min_offset + (max_offset - min_offset) * i // n_splits
        for i in range(1, n_splits + 1)
    ]
    predicates = [
        offset <= bounds[0],
        *((offset > low) & (offset <= high) for low, high in zip(bounds, bounds[1:])),
    ]
    return [messages.where(predicate) for predicate in predicates]


class StagedFileSource:
    """File source that stages rows, sorted by ``order``, in a sibling folder and moves them to ``path`` on demand.

    Writes at least ``files`` non-empty files, which form at least ``batches`` micro-batches. If there
    are too few rows for that, each row gets its own file.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        path: str,
        batches: int,
        files: int | None = None,
    ):
        spark = rows.sparkSession
        self._schema = rows.schema
        self.folder = Folder(spark, path)
        self.folder.create()
        partitions = NumberedDirectories(Folder(spark, f"{path}-waiting"), "share")
        numbered = number_rows(
            rows.select(struct("*").alias("row")), [col("row")[name] for name in order]
        )
        partition_col = floor(
            col("seq_no") * (files or batches) / max(numbered.count(), 1)
        ).alias("share")
        numbered.select("row.*", partition_col).write.partitionBy("share").parquet(
            partitions.root.path
        )
        self.waiting = deque(
            (f"{n}-{name}", partitions[n] / name)
            for n in partitions.numbers()
            for name in sorted(partitions[n].data_names())
        )
        self.n_files, self.files_per_batch = len(self.waiting), max(
            1, len(self.waiting) // batches
        )

    def deliver(self, batches: int | None = None) -> None:
        """Move the files of the next ``batches`` micro-batches into the source folder, or all remaining if None."""
        max_files = self.n_files if batches is None else batches * self.files_per_batch
        for _ in range(min(max_files, len(self.waiting))):
            name, file = self.waiting.popleft()
            file.rename(self.folder / name)

    def stream(self) -> DataFrame:
        return stream_files(
            self.folder.spark,
            self.folder.path,
            PARQUET,
            self._schema,
            self.files_per_batch,
        )
