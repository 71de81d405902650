"""Outbox pattern for relaying stored predictions to a feed that may be unavailable indefinitely.

Each stored batch adds an outbox entry with its batch number. The relay is a separate stream over those
entries: it publishes their batches from the table's log and archives the entries, so it only lists pending
ones. Table writes therefore never block on the feed, and catching up needs neither the source topic nor the
model. Delivery is exactly-once for a directory-backed feed and at-least-once for Kafka.
"""

import logging
import time
import uuid
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from starsift.frames import create_local_df
from starsift.operators.messages import encode_feed
from starsift.sources.batches import BatchTable
from starsift.sources.tables import stream_files
from starsift.sources.topics import Topic
from starsift.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    get_processed_files,
    for_each_batch,
    get_stream_id,
)

log = logging.getLogger(__name__)

FIRST_PAUSE_SECONDS = 1.0
LONGEST_PAUSE_SECONDS = 60.0
BATCHES_PER_DELIVERY = 100
_POLL_SECONDS = 0.1


class _DeliveryError(Exception):
    """Raised when publishing to the feed fails."""


class Outbox:
    """Track and relay the batches of a predictions table to a single feed."""

    def __init__(self, table: BatchTable):
        self._log = table.log
        outbox_dir = table.journal / "outbox"
        self._due = outbox_dir / "due"
        self._sent = outbox_dir / "sent"
        self._progress = outbox_dir / "progress"

    def put(self, batch_no: int) -> None:
        """Enqueue a stored batch for delivery. Idempotent, because the relay reads each file name only once."""
        entry = self._due / str(batch_no)
        temp_file = self._due / f"_{uuid.uuid4().hex}"
        if not entry.exists():
            temp_file.write_text(str(batch_no))
            temp_file.rename(entry)

    def has_feed(self) -> bool:
        """Return whether a relay has ever been started."""
        return self._progress.exists()

    def due_batches(self) -> list[int]:
        """Return unacknowledged batches, excluding sent entries, which are not archived until the next delivery."""
        spark = self._due.spark
        entries_df = create_local_df(
            spark, zip(self._due.data_names()), "ticket string"
        )
        sent_df = get_processed_files(spark, self._progress.path).select(
            substring_index("path", "/", -1).alias("ticket")
        )
        return [
            int(entry)
            for (entry,) in entries_df.join(sent_df, "ticket", "left_anti").collect()
        ]

    def follow(self, feed: Topic, interval: str) -> StreamingQuery:
        """Publish new rows until stopped, retrying failed deliveries with exponential backoff."""
        return self._start(partial(self._send_patiently, feed), interval)

    def catch_up(self, feed: Topic) -> bool:
        """Publish all pending batches. On failure, log the error and return False, leaving the rest pending."""
        try:
            self._start(partial(self._send, feed), AVAILABLE_NOW).awaitTermination()
        except StreamingQueryException as error:
            log.error("the feed is still behind: %s", str(error).partition("\n")[0])
            return False
        return True

    def _start(self, handler: BatchHandler, interval: str | None) -> StreamingQuery:
        pending_dir = self._due
        pending_dir.create()
        if not self._progress.names():
            self._progress.create()
            self._log.restore()
        entries_df = stream_files(
            pending_dir.spark,
            pending_dir.path,
            "text",
            "value string",
            BATCHES_PER_DELIVERY,
            self._sent.path,
        )
        return for_each_batch(entries_df, handler, self._progress.path, interval)

    def _send(self, feed: Topic, entries_df: DataFrame, delivery: int) -> None:
        predictions = self._log.read(
            [int(batch_no) for (batch_no,) in entries_df.collect()]
        )
        try:
            feed.publish(
                encode_feed(predictions),
                once_as=f"{get_stream_id(entries_df.sparkSession)}-{delivery:012d}",
            )
        except Exception as error:
            log.exception(
                "delivery %d is stored, but the feed did not take it", delivery
            )
            raise _DeliveryError from error

    def _send_patiently(
        self, feed: Topic, entries_df: DataFrame, delivery: int
    ) -> None:
        backoff_seconds = FIRST_PAUSE_SECONDS
        while True:
            try:
                return self._send(feed, entries_df, delivery)
            except _DeliveryError:
                if not self._runs_for(
                    get_stream_id(entries_df.sparkSession), backoff_seconds
                ):
                    raise
            backoff_seconds = min(2 * backoff_seconds, LONGEST_PAUSE_SECONDS)

    def _runs_for(self, query_id: str, seconds: float) -> bool:
        """Wait for ``seconds`` and return True, or return False as soon as the relay query is stopped."""
        deadline = time.monotonic() + seconds
        while (query := self._progress.spark.streams.get(query_id)) and query.isActive:
            if time.monotonic() >= deadline:
                return True
            time.sleep(_POLL_SECONDS)
        return False


class RelayedQuery:
    """A proxy for the ``StreamingQuery`` that writes the table, which also manages its outbox relay.

    With ``AVAILABLE_NOW``, the relay runs inside ``awaitTermination``, after the write query has finished.
    """

    def __init__(
        self,
        write_query: StreamingQuery,
        outbox: Outbox,
        feed: Topic,
        interval: str | None,
    ):
        self._storing = write_query
        self._catch_up = partial(outbox.catch_up, feed)
        self.relay = (
            None if interval is AVAILABLE_NOW else outbox.follow(feed, interval)
        )

    def __getattr__(self, name: str):
        return getattr(self._storing, name)

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            terminated = self._storing.awaitTermination(timeout)
        finally:
            if not self._storing.isActive:
                self.stop()
        if self.relay is None and not self._storing.isActive:
            self._catch_up()
        return terminated

    def stop(self) -> None:
        self._storing.stop()
        if self.relay is not None:
            self.relay.stop()
