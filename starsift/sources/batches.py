"""Tables with idempotent appends: each numbered batch is stored exactly once, even when retried."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from starsift.frames import conform_to_schema
from starsift.sources.folders import (
    Folder,
    NumberedDirectories,
    TempDirectories,
    drafted,
)
from starsift.sources.partitions import PartitionedTable
from starsift.sources.tables import PARQUET, TableFormat, read_table, stream_files

# A batch's ``n_rows`` plus any additional aggregates requested by the caller.
TableStats = dict[str, int]

# Roll over to a new generation once the current one reaches this many files or bytes.
GENERATION_FILES = 2000
GENERATION_BYTES = 64 * 2**30

_FIGURES = "_figures"


def _move_batches(
    source: NumberedDirectories,
    target: NumberedDirectories,
    batch_numbers: Sequence[int],
) -> int:
    if batch_numbers:
        target.root.create()
    for batch_no in batch_numbers:
        source[batch_no].rename(target[batch_no], missing_ok=True)
    return len(batch_numbers)


class BatchLog:
    """A folder ``batch_no=N`` for each batch, which appears whole and never changes.

    Retired batches lie in ``_retired``, which neither readers nor streams list.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        table_format: TableFormat = PARQUET,
    ):
        self._spark = spark
        self._schema = schema
        self._format = table_format
        self._batches = NumberedDirectories(Folder(spark, path), "batch_no")
        self._retired = NumberedDirectories(self._batches.root / "_retired", "batch_no")

    def append(
        self, rows: DataFrame, batch_no: int, **aggregates: Column
    ) -> TableStats | None:
        """Write a batch unless it is already committed, and return its stats, or None if it is empty.

        Stats are observed during the write and stored with the batch so that a retry can return them.
        """
        if (stats := self.figures(batch_no)) is not None:
            return stats
        observation, aggregates = Observation(), {"n_rows": count("*"), **aggregates}
        rows = conform_to_schema(rows, self._schema).observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
        with drafted(self._batches[batch_no]) as staging:
            self._format.writer(rows).mode("overwrite").save(staging.folder.path)
            if observation.get["n_rows"]:
                (staging.folder / _FIGURES).write_text(json.dumps(observation.get))
                staging.publish()
        return self.figures(batch_no)

    def figures(self, batch_no: int) -> TableStats | None:
        """Return the stats that ``append`` recorded for the batch, or None if it is not committed."""
        for batch_dir in (self._batches[batch_no], self._retired[batch_no]):
            if batch_dir.is_marked() and (batch_dir / _FIGURES).exists():
                return json.loads((batch_dir / _FIGURES).read_text())
        return None

    def last_batch(self) -> int | None:
        return self._batches.latest()

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read all batches, or only the given ones (which must exist), including the ``batch_no`` column."""
        schema = f"{self._schema}, batch_no bigint"
        base_path = self._batches.root.path
        if batch_numbers is None:
            return read_table(self._spark, base_path, schema, True, self._format)
        reader = self._format.reader(self._spark, schema).option("basePath", base_path)
        return reader.load([self._batches[batch_no].path for batch_no in batch_numbers])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        self._batches.root.create()
        # A glob tolerates a batch being archived during file listing; a vanished subdirectory would fail the stream.
        pattern = f"{self._batches.root.path}/{self._batches.label}=*"
        return stream_files(
            self._spark, pattern, self._format, self._schema, files_per_batch
        )

    def files(self) -> DataFrame:
        """List the ``path`` and ``batch_no`` of each file a stream would read, without opening any of them."""
        files_df = self._spark.read.format("binaryFile").load(self._batches.root.path)
        return files_df.select("path", col("batch_no").cast("long"))

    def retire(self, before: int) -> int:
        """Archive batches numbered below ``before`` and return how many were archived."""
        return _move_batches(
            self._batches,
            self._retired,
            [batch_no for batch_no in self._batches.numbers() if batch_no < before],
        )

    def restore(self) -> int:
        """Restore all archived batches to their original paths."""
        return _move_batches(self._retired, self._batches, self._retired.numbers())


class BatchTable(PartitionedTable):
    """A plain table that supports streaming appends during compaction or rewrites. Rows include their ``batch_no``.

    Batches are appended to the latest ``generation=N`` partition. A compaction or rewrite first opens a
    new generation, which gives it exclusive access to all earlier ones. Because it replaces their files,
    streaming consumers read ``log``, a copy of the batches in the journal, instead of the table. The table
    needs only the log's latest batch, so the others can be archived once every consumer has processed them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        table_format: TableFormat = PARQUET,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, batch_no bigint",
            "generation",
            "batch_no",
            table_format,
        )
        self._row_schema = schema
        self.log = BatchLog(spark, (self.journal / "log").path, schema, table_format)
        self._arriving = NumberedDirectories(self.journal / "arriving", "batch")

    def append(
        self, rows: DataFrame, batch_no: int, **aggregates: Column
    ) -> TableStats | None:
        """Append a batch idempotently, like ``BatchLog.append``. ``rows`` is evaluated at most once.

        A batch is committed once it is in the log. Its table files are already staged by then and only
        need to be moved into place, so a retry moves any remaining files and cannot create duplicates.
        """
        temp_dirs = TempDirectories()
        self._open_generation()
        if (stats := self.log.figures(batch_no)) is None:
            staging_dir = temp_dirs.claim(self._arriving[batch_no])
            batch_df = conform_to_schema(
                rows.withColumn("batch_no", lit(batch_no)), self._schema
            )
            self._format.writer(batch_df).mode("overwrite").save(staging_dir.path)
            staged_df = read_table(
                self._spark,
                staging_dir.path,
                self._row_schema,
                table_format=self._format,
            )
            stats = self.log.append(staged_df, batch_no, **aggregates)
        if stats is not None:
            self._move_in(batch_no)
        temp_dirs.remove(self._arriving[batch_no])
        return stats

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream each log row once, as originally appended. Externally written tables are streamed file by file.

        If log retention is in use, read through ``ConsumerRegistry`` instead so that retention waits for the consumer.
        """
        if self.is_foreign():
            return stream_files(
                self._spark,
                self.folder.path,
                self._format,
                self._row_schema,
                files_per_batch,
            )
        return self.log.stream(files_per_batch)

    def _open_generation(self) -> Folder:
        if generations := self.partitions():
            num_files, size_bytes = self._partitions[generations[-1]].extent()
            generation = generations[-1] + (
                num_files >= GENERATION_FILES or size_bytes >= GENERATION_BYTES
            )
        elif self.is_foreign() or self.log.last_batch() is not None:
            raise FileExistsError(
                f"{self.folder.path} or {self.journal.path} belongs to another table"
            )
        else:
            generation = 0
        self._partitions[generation].create()
        return self._partitions[generation]

    def _move_in(self, batch_no: int) -> None:
        generation_dir = self._open_generation()
        staging_dir = self._arriving[batch_no]
        for name in staging_dir.data_names():
            (staging_dir / name).rename(generation_dir / name, missing_ok=True)

    def _prepare(self) -> None:
        super()._prepare()
        for batch_no in filter(self.log.figures, self._arriving.numbers()):
            self._move_in(batch_no)

    def _settled_partitions(self) -> list[int]:
        generations = super()._settled_partitions()
        if not (generations and self._partitions[generations[-1]].data_names()):
            return generations[:-1]
        self._partitions[generations[-1] + 1].create()
        # A concurrent append may still target the old generation. Move its staged files now so none can land there later.
        self._prepare()
        return generations
