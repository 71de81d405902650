"""Tests for feed recovery after an outage and for archiving processed topic files."""

import os
import time
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from starsift import schemas
from starsift.jobs.score import catch_up_feed, start_feed, start_scoring
from starsift.operators.messages import decode_feed
from starsift.plans import live, scoring, scoring_sql
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import stream_files, table_path
from starsift.sources.topics import FolderTopic, KafkaTopic
from starsift.streaming import outbox
from starsift.streaming.runner import AVAILABLE_NOW, for_each_batch
from tests import awkward
from tests.helpers import assert_same_rows, sql, to_sorted_tuples

RECORDS = Counter(row[:5] for row in awkward.TABLES["streaming_predictions"])


class FlakyFeed(FolderTopic):
    """A feed that refuses connections while its ``.down`` file exists and times out after writing while ``.mute`` does."""

    def publish(self, messages, order=None, once_as=None):
        if os.path.exists(f"{self.path}.down"):
            raise ConnectionRefusedError
        super().publish(messages, order, once_as)
        if os.path.exists(f"{self.path}.mute"):
            raise TimeoutError


def _wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def _stream_predictions(spark, awkward_dir):
    source = table_path(awkward_dir, "streaming_predictions")
    return stream_files(
        spark, source, "parquet", schemas.STREAMING_PREDICTIONS, files_per_batch=1
    )


def test_feed_receives_stored_rows_exactly_once_after_outage_and_restarts(
    spark, awkward_dir, empty_dir
):
    rows = to_sorted_tuples(live.stream_feed_catch_up(spark, awkward_dir))
    assert {row[:5]: (row[5], row[7]) for row in rows} == {
        record: (n, n) for record, n in RECORDS.items()
    }
    assert 0 < sum(row[6] for row in rows) <= RECORDS.total() / 6 + 1
    assert live.stream_feed_catch_up(spark, empty_dir).isEmpty()


def test_running_job_recovers_automatically_and_can_stop_during_outage(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(outbox, "LONGEST_PAUSE_SECONDS", 0.2)
    feed = FlakyFeed(spark, f"{tmp_path}/feed")
    table = f"{tmp_path}/table"
    (tmp_path / "feed.down").touch()
    for should_recover in (False, True):
        caplog.clear()
        job = start_feed(
            _stream_predictions(spark, awkward_dir), table, feed, "100 milliseconds"
        )
        try:
            job.processAllAvailable()
            _wait_until(lambda: caplog.text.count("the feed did not take it") > 1)
            assert (
                predictions_table(spark, table).read().count() == RECORDS.total()
                and feed.read().isEmpty()
            )
            if should_recover:
                (tmp_path / "feed.down").unlink()
                job.relay.processAllAvailable()
        finally:
            job.stop()
    assert (
        Counter(to_sorted_tuples(decode_feed(feed.read()))) == RECORDS
        and not spark.streams.active
    )


def test_failure_between_publish_and_commit_creates_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(outbox, "BATCHES_PER_DELIVERY", 1)
    feed = FlakyFeed(spark, f"{tmp_path}/feed")
    table = f"{tmp_path}/table"
    start_feed(
        _stream_predictions(spark, awkward_dir), table, None, AVAILABLE_NOW
    ).awaitTermination()
    predictions_table(spark, table).compact()
    (tmp_path / "feed.mute").touch()
    assert not catch_up_feed(spark, table, feed)
    (tmp_path / "feed.mute").unlink()
    assert catch_up_feed(spark, table, feed) and catch_up_feed(spark, table, feed)
    assert (predictions_table(spark, table).journal / "outbox/due").data_names() == [
        "2"
    ]
    assert Counter(to_sorted_tuples(decode_feed(feed.read()))) == RECORDS


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_messages_are_stored_and_retained_exactly_once_during_archiving(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    actual = scoring.stream_topic_retention(spark, tables_dir)
    assert_same_rows(
        actual.drop("files_delivered", "files_left"),
        sql(tables_dir, scoring_sql.RETAINED_MESSAGES),
    )
    assert actual.where(
        "files_delivered < 24 OR files_left > files_delivered / 8"
    ).isEmpty()


def test_files_are_archived_unchanged_only_when_enabled_and_after_commit(
    spark, model_path, tmp_path
):
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(spark, f"{tmp_path}/topic", files_per_batch=1)
    published_files = {}

    def publish_file(name: str, days_old: int) -> None:
        published_files[name] = f'{{"text": "{name}"}}'
        (tmp_path / "topic" / name).write_text(published_files[name])
        os.utime(tmp_path / "topic" / name, (time.time() - days_old * 86_400,) * 2)

    def read_files(subdir: str) -> dict[str, str]:
        return {
            path.name: path.read_text()
            for path in (tmp_path / subdir).rglob("*")
            if path.is_file()
        }

    def run_scoring(table: str, **options) -> None:
        start_scoring(
            spark,
            topic,
            model_path,
            f"{tmp_path}/{table}",
            interval=AVAILABLE_NOW,
            **options,
        ).awaitTermination()

    def fail_batch(report) -> None:
        raise InterruptedError

    publish_file("first", 2)
    publish_file("second", 1)
    run_scoring("plain")
    with pytest.raises(StreamingQueryException):
        run_scoring("table", archive=f"{tmp_path}/archive", on_batch=fail_batch)
    assert read_files("topic") == published_files
    run_scoring("table", archive=f"{tmp_path}/archive")
    publish_file("late", 32)
    run_scoring("table", archive=f"{tmp_path}/archive")
    assert (
        list(read_files("topic")) == ["late"]
        and read_files("topic") | read_files("archive") == published_files
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/table").select("short_text")
    ) == [(name,) for name in sorted(published_files)]
    with pytest.raises(ValueError, match="retention"):
        KafkaTopic(spark, "broker.example:9092", "reviews").stream(
            f"{tmp_path}/archive"
        )


def test_topic_file_count_stays_bounded_over_many_batches(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    file_counts = []
    n_batches = 200
    stream = FolderTopic(spark, str(topic_dir)).stream(f"{tmp_path}/archive")

    def publish_next_file(_, batch_no: int) -> None:
        if batch_no + 1 < n_batches:
            (topic_dir / str(batch_no + 1)).write_text("{}")
        file_counts.append(len(os.listdir(topic_dir)))

    (topic_dir / "0").write_text("{}")
    query = for_each_batch(
        stream, publish_next_file, f"{tmp_path}/progress", "0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(file_counts) == n_batches and max(file_counts) <= 10
