"""Track the streaming consumers of a predictions table and archive fully consumed batches.

A consumer lists the whole log on every micro-batch, and the log gains a directory every few seconds.
Consumers therefore register with the table, so that a batch processed by all of them and by the feed
can be archived, which removes it from the listing. Each consumer's progress is read from its own
checkpoint, so it does not need to be running and may lag indefinitely.
"""

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from starsift.sources.batches import BatchTable
from starsift.sources.folders import Folder
from starsift.streaming.outbox import Outbox
from starsift.streaming.runner import get_processed_files


class ConsumerRegistry:
    """The consumers of one table, each identified by the output directory that holds its checkpoint."""

    def __init__(self, table: BatchTable):
        self._table = table
        self._log = table.log
        self._spark = table.folder.spark
        self._register = table.journal / "followers"

    def stream_for(
        self, output_path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream each appended row once, for the consumer about to start or resume at ``output_path``.

        Archived batches are restored to the log for a new consumer. Existing consumers skip them, since
        their checkpoints record them as processed.
        """
        if not self._table.is_foreign():
            output_dir = Folder(self._spark, output_path)
            output_dir.create()
            is_new = self._sign_up(output_dir.qualified_path())
            if is_new or get_processed_files(self._spark, output_path).isEmpty():
                self._log.restore()
        return self._table.stream(files_per_batch)

    def outputs(self) -> list[str]:
        """Return the output paths of registered consumers, excluding any whose output has been deleted."""
        registered_paths = (
            (self._register / name).read_text() for name in self._register.data_names()
        )
        return sorted(
            output_path
            for output_path in registered_paths
            if Folder(self._spark, output_path).exists()
        )

    def retire_passed_batches(self) -> int:
        """Archive all batches before the earliest one a consumer or the feed still needs, and return the count.

        The latest batch is always retained. This is safe to run while the writer and consumers are
        active, and an interruption leaves each batch either in the log or in the archive.
        """
        if (latest_batch := self._log.last_batch()) is None:
            return 0
        outbox = Outbox(self._table)
        output_paths = self.outputs()
        has_feed = outbox.has_feed()
        required_batches = [
            latest_batch,
            *self._first_unfinished(output_paths),
            *(outbox.due_batches() if has_feed else ()),
        ]
        archived_count = self._log.retire(min(required_batches))
        if (output_paths, has_feed) != (self.outputs(), outbox.has_feed()):
            # A consumer or feed started concurrently and needs the log from the beginning.
            self._log.restore()
            return 0
        return archived_count

    def _sign_up(self, output_path: str) -> bool:
        """Register a consumer. Return False if it is already registered."""
        entry = self._register / hashlib.sha256(output_path.encode()).hexdigest()
        if entry.exists():
            return False
        temp_file = self._register / f"_{uuid.uuid4().hex}"
        temp_file.write_text(output_path)
        temp_file.rename(entry)
        return True

    def _first_unfinished(self, output_paths: list[str]) -> list[int]:
        """Return the earliest batch with an unprocessed file for each lagging consumer."""
        join_key = substring_index("path", "/", -2).alias("name")
        log_files_df, earliest_batches = (
            self._log.files().select("batch_no", join_key),
            [],
        )
        for output_path in output_paths:
            unprocessed_df = log_files_df.join(
                get_processed_files(self._spark, output_path).select(join_key),
                "name",
                "left_anti",
            )
            earliest_batches += unprocessed_df.agg(F.min("batch_no")).first()
        return [batch_no for batch_no in earliest_batches if batch_no is not None]
