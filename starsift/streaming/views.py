"""Materialized views maintained by streaming queries.

``View(spark, path).start(stream)`` keeps a view up to date, and ``View(spark, path).read()`` returns
its current rows from any process. Restarting a view at the same path resumes from its checkpoint.
Results are independent of arrival order and micro-batch boundaries, and late data is never dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    to_date,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.functions.labels import parse_message_label
from starsift.functions.numbers import parse_long, total
from starsift.functions.text import or_empty
from starsift.operators.messages import decode_messages
from starsift.operators.ordering import with_running_totals
from starsift.operators.reports import (
    LATEST_COLUMNS,
    SERIES_LENGTH,
    counters,
    latest_predictions,
    count_sentiments,
)
from starsift.session import cached
from starsift.sources.batches import BatchLog
from starsift.sources.predictions import current_predictions_table
from starsift.sources.tables import PARQUET, TableFormat
from starsift.sources.upserts import KeyedTable
from starsift.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    for_each_batch,
    for_each_result,
)
from starsift.streaming.sinks import RunningResult

_COUNTERS_SCHEMA = "total bigint, positif bigint, neutre bigint, negatif bigint"


def _make_group_aggregator(
    key: str, default_agg: Callable[[str], Column], **overrides: Callable[[str], Column]
):
    """Return a function that groups by ``key`` and aggregates every other column.

    Each column uses ``default_agg`` unless it has an entry in ``overrides``.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        value_columns = (column for column in df.columns if column != key)
        return df.groupBy(key).agg(
            *(
                overrides.get(column, default_agg)(column).alias(column)
                for column in value_columns
            )
        )

    return aggregate


class View(ABC):
    """Base class for a result stored at ``path`` and updated by a streaming query."""

    def __init__(self, path: str, store: RunningResult | KeyedTable):
        self.path, self._store = path, store

    def start(
        self, stream: DataFrame, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the view's checkpoint if there is one."""
        return self._follow(stream, interval)

    def read(self) -> DataFrame:
        """Return the view's current rows."""
        return self._store.read()

    @abstractmethod
    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        """Start the query that writes to the store."""


class Counters(View):
    """Total and per-class counts for a stream of predictions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, RunningResult(spark, path, _COUNTERS_SCHEMA))

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        return for_each_result(
            count_sentiments(stream),
            "complete",
            self._store.replace,
            self.path,
            interval,
        )

    def read(self) -> DataFrame:
        counts_df = super().read()
        return counts_df.agg(*(total(name).alias(name) for name in counts_df.columns))


class Latest(View):
    """The top ``limit`` predictions by sequence number, updated by merging each batch with the stored rows."""

    _SCHEMA = "row_no int, seq_no bigint, sentiment_value int, predicted_sentiment string, short_text string"

    def __init__(self, spark: SparkSession, path: str, limit: int = SERIES_LENGTH):
        self._top = partial(latest_predictions, limit=limit)
        super().__init__(
            path, RunningResult(spark, path, self._SCHEMA, self._top, max_parts=1)
        )

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        return for_each_batch(
            stream.select(*LATEST_COLUMNS), self._add, self.path, interval
        )

    def _add(self, batch_df: DataFrame, batch_no: int) -> None:
        self._store.add(self._top(batch_df), batch_no)


class MinuteCounts(View):
    """Class counts and running accuracy per one-minute window of ``stored_at``.

    The state holds one row per minute, or about half a million rows per year.
    """

    _SCHEMA = f"window_start timestamp, {_COUNTERS_SCHEMA}, n_labelled bigint, n_correct bigint"

    def __init__(self, spark: SparkSession, path: str):
        # Counts never decrease, so max() selects the latest values for each window.
        super().__init__(
            path,
            RunningResult(
                spark, path, self._SCHEMA, _make_group_aggregator("window_start", F.max)
            ),
        )

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        true_label = parse_message_label(col("score"))
        windowed_df = stream.groupBy(F.window("stored_at", "1 minute")).agg(
            *counters(),
            count(true_label).alias("n_labelled"),
            count_if(true_label == col("sentiment_value")).alias("n_correct"),
        )
        updates_df = windowed_df.withColumn("window_start", col("window.start"))
        return for_each_result(
            updates_df, "update", self._store.add, self.path, interval
        )

    def read(self) -> DataFrame:
        counts_df = super().read()
        running_total_columns = {
            "labelled_so_far": "n_labelled",
            "correct_so_far": "n_correct",
        }
        cumulative_df = with_running_totals(
            counts_df, "window_start", to_date("window_start"), running_total_columns
        )
        accuracy = try_divide("correct_so_far", "labelled_so_far")
        return cumulative_df.select(
            *counts_df.columns, accuracy.alias("running_accuracy")
        )


class NegativeAlerts(View):
    """Sliding windows of ``stored_at`` with at least ``min_rows`` predictions and ``min_percent`` percent negative.

    All windows are re-evaluated after each batch, so late data can raise or retract an alert.
    """

    _SCHEMA = (
        "window_start timestamp, total bigint, negatif bigint, negative_share double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: str = "30 minutes",
        slide: str = "5 minutes",
        min_rows: int = 5,
        min_percent: int = 30,
    ):
        super().__init__(path, RunningResult(spark, path, self._SCHEMA))
        self._window = F.window("stored_at", window, slide)
        self._is_surge = (col("total") >= min_rows) & (
            col("negatif") * 100 >= col("total") * min_percent
        )

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        surges_df = stream.groupBy(self._window).agg(*counters()).where(self._is_surge)
        alerts_df = surges_df.withColumns(
            {
                "window_start": col("window.start"),
                "negative_share": col("negatif") / col("total"),
            }
        )
        return for_each_result(
            alerts_df, "complete", self._store.replace, self.path, interval
        )


class ProductSentiment(View):
    """Class counts per product, with product IDs joined from the holdout set on ``seq_no``.

    Each batch is pre-aggregated by ``seq_no``, so a frequently repeated key enters the join as a
    single row. Predictions with a null score come from malformed messages and are excluded.
    """

    _SCHEMA = f"product_id string, {_COUNTERS_SCHEMA}, last_stored_at timestamp"
    # Prune the holdout scan to the seq_no ranges (2 ** 20 keys each) in the batch, unless there are too many.
    _STRETCH_BITS, _MAX_STRETCHES = 20, 32

    def __init__(
        self, spark: SparkSession, path: str, holdout: DataFrame | None = None
    ):
        self._holdout = holdout
        self._by_product = _make_group_aggregator(
            "product_id", F.sum, last_stored_at=F.max
        )
        super().__init__(
            path, RunningResult(spark, path, self._SCHEMA, self._by_product)
        )

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        if self._holdout is None:
            raise ValueError("the holdout is needed to look up products")
        valid_df = stream.where(col("score").isNotNull()).select(
            "seq_no", "predicted_sentiment", "stored_at"
        )
        return for_each_batch(valid_df, self._add, self.path, interval)

    def _add(self, batch_df: DataFrame, batch_no: int) -> None:
        counts_df = batch_df.groupBy("seq_no").agg(
            *counters(), F.max("stored_at").alias("last_stored_at")
        )
        with cached(counts_df):
            products_df = self._holdout.where(self._near(counts_df)).select(
                "seq_no", "product_id"
            )
            joined_df = counts_df.join(products_df, "seq_no", "left").drop("seq_no")
            self._store.add(self._by_product(joined_df), batch_no)

    def _near(self, keys_df: DataFrame) -> Column:
        bits = self._STRETCH_BITS
        range_ids = (
            keys_df.select(shiftright("seq_no", bits))
            .distinct()
            .take(self._MAX_STRETCHES + 1)
        )
        if len(range_ids) > self._MAX_STRETCHES:
            return lit(True)
        predicate = lit(False)
        for (range_id,) in range_ids:
            predicate |= col("seq_no").between(
                range_id << bits, ((range_id + 1) << bits) - 1
            )
        return predicate


class MessageAudit(View):
    """Throughput and error counts for the review topic per ten-minute window of ``sent_at``.

    Malformed messages are written to ``quarantine`` unchanged. Both outputs share one pass over each batch.
    """

    _SCHEMA = (
        "window_start timestamp, n_messages bigint, n_bytes bigint, n_unreadable bigint, "
        "n_bad_order bigint, n_no_text bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.quarantine = BatchLog(spark, f"{path}/quarantine", schemas.TOPIC)
        self._by_window = _make_group_aggregator("window_start", F.sum)
        super().__init__(
            path, RunningResult(spark, f"{path}/windows", self._SCHEMA, self._by_window)
        )

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        return for_each_batch(stream, self._add, self.path, interval)

    def _add(self, batch_df: DataFrame, batch_no: int) -> None:
        is_readable = col("readable")
        error_conditions = {
            "n_unreadable": ~is_readable,
            "n_bad_order": is_readable & parse_long(col("message_order")).isNull(),
            "n_no_text": is_readable & (or_empty(col("message_text")) == ""),
        }
        audit_df = decode_messages(batch_df).select(
            F.window("sent_at", "10 minutes")["start"].alias("window_start"),
            lit(1).alias("n_messages"),
            coalesce(octet_length("payload"), lit(0)).alias("n_bytes"),
            *(
                condition.cast("int").alias(name)
                for name, condition in error_conditions.items()
            ),
            when(~is_readable, struct(*batch_df.columns)).alias("unreadable"),
        )
        with cached(audit_df):
            self.quarantine.append(
                audit_df.where(col("n_unreadable") == 1).select("unreadable.*"),
                batch_no,
            )
            self._store.add(self._by_window(audit_df.drop("unreadable")), batch_no)


class FirstMessages(View):
    """The review topic deduplicated by integer ``order``, keeping the message with the lowest offset.

    If offsets are equal or missing (as with a text file source), the earliest arrival is kept.
    Each batch is upserted into a table keyed by ``seq_no``. That table is the only deduplication
    state, so the state survives restarts and never expires.
    """

    _SCHEMA = (
        "seq_no bigint, message_offset bigint, score string, message_text string, "
        "arrival struct<batch_no: bigint, sent_at: timestamp, message_partition: string, row_no: bigint>"
    )

    def __init__(self, spark: SparkSession, path: str):
        order_by = [col("message_offset"), col("arrival")]
        super().__init__(
            path, KeyedTable(spark, path, self._SCHEMA, "seq_no", order_by)
        )

    def read(self) -> DataFrame:
        return super().read().drop("arrival")

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        return for_each_batch(stream, self._add, self.path, interval)

    def _add(self, batch_df: DataFrame, batch_no: int) -> None:
        partition = (
            col("message_partition")
            if "message_partition" in batch_df.columns
            else lit("")
        )
        arrival_order = struct(
            lit(batch_no), "sent_at", partition, monotonically_increasing_id()
        )
        decoded_df = decode_messages(batch_df.withColumn("arrival", arrival_order))
        self._store.merge(
            decoded_df.withColumn("seq_no", parse_long(col("message_order"))), batch_no
        )


class CurrentPredictions(View):
    """The latest prediction by ``stored_at`` for each ``seq_no``, with its version count.

    Each batch is upserted into a table keyed by ``seq_no``, so replays update existing rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_format: TableFormat = PARQUET
    ):
        super().__init__(path, current_predictions_table(spark, path, table_format))

    def _follow(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        return for_each_batch(
            stream.withColumn("n_versions", lit(1)),
            self._store.merge,
            self.path,
            interval,
        )
