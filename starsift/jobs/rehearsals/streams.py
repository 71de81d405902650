"""Simulate restarts, a model swap, a feed outage and topic archiving for the streaming jobs."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, octet_length, when

from starsift import schemas
from starsift.jobs.rehearsals import InjectedFailure
from starsift.jobs.rehearsals.arrivals import StagedFileSource, split_by_offset
from starsift.jobs.score import BatchReport, start_feed, start_scoring
from starsift.operators.messages import FEED_COLUMNS, decode_feed
from starsift.operators.replay import count_row_occurrences
from starsift.sources.folders import Folder, TempDirectories
from starsift.sources.models import ModelStore
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import TableFormat, read_table
from starsift.sources.topics import ArchivedTopic, FolderTopic
from starsift.streaming.runner import AVAILABLE_NOW

_LATE_FILE_AGE = timedelta(days=30)
_NESTED_PARQUET = TableFormat(options={"recursiveFileLookup": "true"})


def simulate_restart(messages: DataFrame, model_path: str, folder: str) -> DataFrame:
    """Run the scoring stream three times and return its table with the ``run_no`` that wrote each row.

    Run 1 reads some of the messages and fails mid-batch. Run 2 retries that batch and processes
    the rest. Run 3 finds no new data.
    """
    spark = messages.sparkSession
    topic = ArchivedTopic(spark, f"{folder}/topic")
    table_path = f"{folder}/streaming_predictions"
    early_messages, late_messages = split_by_offset(messages, 2)
    failed_batches: list[int] = []

    def inject_failure(report: BatchReport) -> None:
        failed_batches.append(report.batch_no)
        raise InjectedFailure(f"rehearsing a stop in batch {report.batch_no}")

    def run_stream(**options) -> None:
        start_scoring(
            spark, topic, model_path, table_path, interval=AVAILABLE_NOW, **options
        ).awaitTermination()

    topic.publish(early_messages)
    try:
        run_stream(on_batch=inject_failure)
    except StreamingQueryException:
        if not failed_batches:
            raise
    topic.publish(late_messages)
    run_stream()
    run_stream()

    run_no = when(col("batch_no") <= max(failed_batches, default=-1), 1).otherwise(2)
    return predictions_table(spark, table_path).read().withColumn("run_no", run_no)


def simulate_model_swap(
    messages: DataFrame, old_model: PipelineModel, new_model: PipelineModel, folder: str
) -> DataFrame:
    """Score with ``old_model``, save ``new_model`` while the stream runs, and return the predictions table."""
    spark = messages.sparkSession
    topic = ArchivedTopic(spark, f"{folder}/topic")
    table_path = f"{folder}/streaming_predictions"
    model_path = f"{folder}/model"
    model_store = ModelStore(spark, model_path)
    early_messages, late_messages = split_by_offset(messages, 2)

    model_store.save(old_model)
    topic.publish(early_messages)
    query = start_scoring(
        spark,
        topic,
        model_path,
        table_path,
        interval="100 milliseconds",
        follow_model=True,
    )
    try:
        query.processAllAvailable()
        model_store.save(new_model)
        topic.publish(late_messages)
        query.processAllAvailable()
    finally:
        query.stop()
    return predictions_table(spark, table_path).read()


def simulate_topic_retention(
    messages: DataFrame, model_path: str, folder: str, batches: int = 8, files: int = 24
) -> DataFrame:
    """Score a topic while archiving consumed files, with a restart midway and the last file backdated a month.

    Returns one row per message with its stored class, its row count in the table (``times_stored``), its
    count across topic and archive (``times_kept``), and the number of topic files delivered and remaining.
    """
    spark = messages.sparkSession
    source = StagedFileSource(
        messages, ["message_offset"], f"{folder}/topic", batches, files
    )
    topic = ArchivedTopic(spark, source.folder.path, source.files_per_batch)
    table_path = f"{folder}/streaming_predictions"
    archive_path = f"{folder}/archive"
    if source.waiting:
        source.waiting[-1][1].set_modified(time.time() - _LATE_FILE_AGE.total_seconds())
    for n_batches in (batches // 2, None):
        source.deliver(n_batches)
        start_scoring(
            spark,
            topic,
            model_path,
            table_path,
            interval=AVAILABLE_NOW,
            archive=archive_path,
        ).awaitTermination()

    unarchived = topic.read().select(*messages.columns)
    retained = unarchived.union(
        read_table(spark, archive_path, schemas.TOPIC, True, _NESTED_PARQUET)
    ).select(
        "message_offset",
        "sent_at",
        octet_length("payload").cast("long").alias("payload_bytes"),
    )
    stored = (
        predictions_table(spark, table_path)
        .read()
        .select("message_offset", "sentiment_value", "batch_no")
    )
    return (
        retained.unionByName(stored, allowMissingColumns=True)
        .groupBy("message_offset")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("sent_at", "payload_bytes", "sentiment_value")
            ),
            count("batch_no").alias("times_stored"),
            count_if(isnull("batch_no")).alias("times_kept"),
            lit(source.n_files).cast("long").alias("files_delivered"),
            lit(len(unarchived.inputFiles())).cast("long").alias("files_left"),
        )
    )


@contextmanager
def _make_unwritable(folder: Folder, own: TempDirectories) -> Iterator[None]:
    """Temporarily replace a folder managed by ``own`` with a regular file so that writes to it fail."""
    backup = Folder(folder.spark, f"{folder.path}-aside")
    own.move(folder, backup)
    own.claim(folder).write_text("out of order")
    try:
        yield
    finally:
        own.remove(folder)
        own.move(backup, folder)


def simulate_feed_outage(
    predictions: DataFrame, folder: str, batches: int = 6
) -> DataFrame:
    """Store and relay predictions, with the feed unavailable after the first batch until all are stored.

    The job is restarted during the outage and again after it. Returns each distinct record with its
    counts in the table and the feed at the end of the outage, and its count in the feed after recovery.
    """
    spark = predictions.sparkSession
    temp_dirs = TempDirectories()
    source = StagedFileSource(
        predictions, ["stored_at", "seq_no"], f"{folder}/arrivals", batches
    )
    feed_folder = temp_dirs.claim(Folder(spark, f"{folder}/feed"))
    table_path = f"{folder}/streaming_predictions"
    feed_folder.create()
    feed = FolderTopic(spark, feed_folder.path)

    def run_stream(n_batches: int | None = None) -> None:
        source.deliver(n_batches)
        start_feed(source.stream(), table_path, feed, AVAILABLE_NOW).awaitTermination()

    run_stream(1)
    with _make_unwritable(feed_folder, temp_dirs):
        run_stream(batches // 2 - 1)
        run_stream()
    # Files are listed when a table is opened, so both DataFrames are snapshots unaffected by the next run.
    stored = predictions_table(spark, table_path).read()
    feed_before_recovery = decode_feed(feed.read())
    run_stream()
    return count_row_occurrences(
        FEED_COLUMNS.values(),
        n_stored=stored,
        n_fed_before=feed_before_recovery,
        n_fed=decode_feed(feed.read()),
    )
