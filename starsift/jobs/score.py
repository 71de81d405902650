"""Score the live stream, review tables and stored predictions with a saved model."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from starsift import schemas
from starsift.frames import create_empty_df, repartition_if_needed
from starsift.functions.labels import class_name
from starsift.functions.text import Cleaner
from starsift.model.classifier import score_text
from starsift.sources.models import ModelStore
from starsift.sources.predictions import open_predictions, predictions_table
from starsift.sources.tables import PARQUET, TableFormat
from starsift.sources.topics import Topic, open_topic
from starsift.streaming.followers import ConsumerRegistry
from starsift.streaming.outbox import Outbox, RelayedQuery
from starsift.streaming.runner import DEFAULT_TRIGGER_INTERVAL, for_each_batch
from starsift.streaming.scoring import score_messages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch of the scoring stream."""

    batch_no: int
    model_version: int
    n_rows: int
    n_unreadable: int


def _attach_feed_relay(
    write_query: StreamingQuery,
    outbox: Outbox,
    feed: Topic | None,
    interval: str | None,
) -> StreamingQuery | RelayedQuery:
    return (
        write_query
        if feed is None
        else RelayedQuery(write_query, outbox, feed, interval)
    )


def start_scoring(
    spark: SparkSession,
    topic: str | Topic,
    model_path: str,
    table_path: str,
    feed: str | Topic | None = None,
    *,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    follow_model: bool = False,
    wait_seconds: float = 0,
    cleaner: Cleaner | None = None,
    already_cleaned: bool = False,
    archive: str | None = None,
    table_format: TableFormat = PARQUET,
    on_batch: Callable[[BatchReport], None] = lambda report: None,
) -> StreamingQuery | RelayedQuery:
    """Score the topic from its earliest offset, store each prediction exactly once and publish it to the feed.

    A new ``table_path`` starts an empty table; an existing one resumes from its checkpoint. The model
    is loaded once, after waiting up to ``wait_seconds`` for a fully saved one. With ``follow_model``,
    the stream switches to newly saved versions between micro-batches. Each batch's report is logged
    and passed to ``on_batch`` just before the batch is committed. Each batch is read from the topic
    once, and empty batches are skipped. A feed failure does not stop the stream; the feed catches up
    when it recovers.

    A model that requires a different ``cleaner`` is rejected. Set ``already_cleaned`` to skip cleaning
    for text that ``cleaner`` has already processed, such as a published holdout. If ``archive`` is set,
    topic files are moved there once their messages are stored; otherwise the topic is not modified.
    """
    model_store = ModelStore(spark, model_path, cleaner)
    initial_model = model_store.load(wait_seconds)
    table = predictions_table(spark, table_path, table_format)
    outbox = Outbox(table)
    feed_topic = feed and open_topic(spark, feed)

    def process_batch(messages: DataFrame, batch_no: int) -> None:
        version, model = model_store.load() if follow_model else initial_model
        provenance = {"model_version": lit(version), "old_sentiment": lit(None)}
        scored = score_messages(model, messages, cleaner, already_cleaned).withColumns(
            provenance
        )
        if metrics := table.append(
            scored,
            batch_no,
            model_version=F.max("model_version"),
            n_unreadable=count_if(~col("readable")),
        ):
            outbox.put(batch_no)
            report = BatchReport(batch_no, **metrics)
            log.info("%s", report)
            on_batch(report)

    write_query = for_each_batch(
        open_topic(spark, topic).stream(archive), process_batch, table_path, interval
    )
    return _attach_feed_relay(write_query, outbox, feed_topic, interval)


def start_feed(
    predictions: DataFrame,
    table_path: str,
    feed: str | Topic | None = None,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
    table_format: TableFormat = PARQUET,
) -> StreamingQuery | RelayedQuery:
    """Store a stream of precomputed predictions and relay them to the optional feed, as ``start_scoring`` does."""
    spark = predictions.sparkSession
    table = predictions_table(spark, table_path, table_format)
    empty_df = create_empty_df(spark, schemas.SCORED_MESSAGES)
    outbox = Outbox(table)
    feed_topic = feed and open_topic(spark, feed)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.append(
            batch_df.unionByName(empty_df, allowMissingColumns=True), batch_no
        ):
            outbox.put(batch_no)

    return _attach_feed_relay(
        for_each_batch(predictions, process_batch, table_path, interval),
        outbox,
        feed_topic,
        interval,
    )


def catch_up_feed(
    spark: SparkSession,
    table_path: str,
    feed: str | Topic,
    table_format: TableFormat = PARQUET,
) -> bool:
    """Publish pending rows to the feed while the stream is stopped. Return False if publishing fails."""
    return Outbox(predictions_table(spark, table_path, table_format)).catch_up(
        open_topic(spark, feed)
    )


def retire_batches(spark: SparkSession, table_path: str) -> int:
    """Remove batches processed by all consumers and the feed from the batch log, and return their count.

    No data is deleted and the table keeps every row. Safe to run while streams are active.
    """
    return ConsumerRegistry(
        predictions_table(spark, table_path)
    ).retire_passed_batches()


def score_reviews(
    reviews: DataFrame, model_path: str, cleaner: Cleaner | None = None
) -> DataFrame:
    """Add ``predicted_sentiment`` and ``confidence`` to every review, including unrated ones."""
    _, model = ModelStore(reviews.sparkSession, model_path, cleaner).load()
    return score_text(model, reviews, "review_text", cleaner).select(
        *reviews.columns,
        class_name(col("prediction")).alias("predicted_sentiment"),
        array_max("probability").alias("confidence"),
    )


def compact_predictions(
    spark: SparkSession, table_path: str, table_format: TableFormat = PARQUET
) -> bool:
    """Compact the small files of either predictions table. Return False if there is nothing new to compact.

    An append stream and its downstream views can keep running; an upsert stream must be stopped first.
    """
    return open_predictions(spark, table_path, table_format).compact()


def backfill(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
    already_cleaned: bool = False,
) -> DataFrame:
    """Rescore either predictions table in place with the current model, and return the table.

    Scoring uses ``short_text``, the only text the tables store. If the table has an ``old_sentiment``
    column, it holds the previous model's prediction. An interrupted backfill can be rerun without data
    loss. Downstream views still count each row once, under its originally stored class.
    As with compaction, an upsert stream must be stopped first.
    """
    version, model = ModelStore(spark, model_path, cleaner).load()

    def rescore(df: DataFrame) -> DataFrame:
        if "old_sentiment" in df.columns:
            keep_if_same_version = when(
                col("model_version") == version, col("old_sentiment")
            )
            df = df.withColumn(
                "old_sentiment",
                keep_if_same_version.otherwise(col("predicted_sentiment")),
            )
        return score_text(
            model, repartition_if_needed(df), "short_text", cleaner, already_cleaned
        ).withColumns(
            {
                "predicted_sentiment": class_name(col("prediction")),
                "sentiment_value": col("prediction"),
                "confidence": array_max("probability"),
                "model_version": lit(version),
            }
        )

    table = open_predictions(spark, table_path, table_format)
    table.rewrite(rescore)
    return table.read()
