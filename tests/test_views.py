import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift import schemas
from starsift.plans import live_sql
from starsift.sources.tables import open_table, stream_files
from starsift.sources.topics import FolderTopic
from starsift.streaming import sinks, views
from starsift.streaming.runner import AVAILABLE_NOW
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    uncommit_last_batch,
    make_df,
    records,
    sql,
    to_sorted_tuples,
)

PREDICTIONS = "streaming_predictions"
MESSAGES = "review_messages"
VIEWS = {
    views.Counters: (PREDICTIONS, live_sql.STREAM_COUNTERS),
    views.Latest: (PREDICTIONS, live_sql.STREAM_LATEST),
    views.MinuteCounts: (PREDICTIONS, live_sql.STREAM_WINDOWED_SENTIMENT),
    views.NegativeAlerts: (PREDICTIONS, live_sql.STREAM_NEGATIVE_ALERTS),
    views.ProductSentiment: (PREDICTIONS, live_sql.STREAM_PRODUCT_SENTIMENT),
    views.CurrentPredictions: (PREDICTIONS, live_sql.STREAM_UPSERT_PREDICTIONS),
    views.MessageAudit: (MESSAGES, live_sql.STREAM_MESSAGE_AUDIT),
    views.FirstMessages: (MESSAGES, live_sql.STREAM_DROP_RESENDS),
}


class IncrementalSource:
    """A test data directory where files are appended to one table, one file per micro-batch."""

    def __init__(self, spark, data_dir, table):
        data_dir.mkdir()
        self.spark = spark
        self.schema = schemas.TABLES[table]
        self.table = data_dir / f"{table}.parquet"
        self.folder = awkward.write_tables(
            data_dir, {**awkward.TABLES, table: []}, files=1
        )

    def deliver(self, rows, days_old=0):
        file = self.table / f"part-{len(list(self.table.iterdir()))}.parquet"
        pq.write_table(awkward.arrow_table(rows, self.schema), file)
        os.utime(file, (time.time() - days_old * 86_400,) * 2)

    def catch_up(self, view):
        stream = stream_files(
            self.spark, str(self.table), "parquet", self.schema, files_per_batch=1
        )
        view.start(stream, AVAILABLE_NOW).awaitTermination()


@pytest.mark.parametrize("view_type", VIEWS, ids=lambda view_type: view_type.__name__)
def test_view_matches_sql_across_batches_restarts_and_file_ages(
    spark, tmp_path, view_type
):
    table, query = VIEWS[view_type]
    source = IncrementalSource(spark, tmp_path / "data", table)
    path = f"{tmp_path}/view"
    options = (
        {"holdout": open_table(spark, source.folder, "test_set")}
        if view_type is views.ProductSentiment
        else {}
    )
    reversed_rows = awkward.TABLES[table][::-1]

    for days_old, batches in {
        0: [reversed_rows[:30], reversed_rows[30::2]],
        30: [reversed_rows[31::2]],
    }.items():
        for rows in batches:
            source.deliver(rows, days_old)
        source.catch_up(view_type(spark, path, **options))
        assert_same_rows(view_type(spark, path).read(), sql(source.folder, query))
        uncommit_last_batch(path)


def _make_predictions(count, sentiment, event_time=awkward.START):
    return [(n, "text", "0", sentiment, 0, event_time) for n in range(count)]


def test_late_rows_can_retract_alert(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path / "data", PREDICTIONS)
    alerts = views.NegativeAlerts(spark, f"{tmp_path}/view")
    source.deliver(_make_predictions(3, "negatif") + _make_predictions(7, "positif"))
    source.catch_up(alerts)
    assert [row[1:] for row in to_sorted_tuples(alerts.read())] == [(10, 3, 0.3)] * 6
    source.deliver(_make_predictions(1, "positif"))
    source.catch_up(alerts)
    assert alerts.read().isEmpty()


def test_minute_counts_include_arbitrarily_late_rows(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path / "data", PREDICTIONS)
    view = views.MinuteCounts(spark, f"{tmp_path}/view")
    for days in (0, 900, 900, 0):
        source.deliver(
            _make_predictions(1, "neutre", awkward.START + timedelta(days=days))
        )
    source.catch_up(view)
    assert [row[1] for row in to_sorted_tuples(view.read())] == [2, 2]


def test_deduplication_keeps_first_message_on_topic_without_offsets(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    view = views.FirstMessages(spark, f"{tmp_path}/view")
    (tmp_path / "topic").mkdir()

    def write_messages(file_name: str, age_seconds: int, *texts: str) -> None:
        file = tmp_path / "topic" / file_name
        file.write_text(
            "".join(
                f'{{"order": "{n}", "text": "{text}"}}\n'
                for text in texts
                for n in range(200)
            )
        )
        os.utime(file, (time.time() - age_seconds,) * 2)

    write_messages("b", 60, "original", "again in the same file")
    write_messages("a", 30, "in a later file")
    view.start(topic.stream(), AVAILABLE_NOW).awaitTermination()
    write_messages("0", 90, "a file that comes late")
    view.start(topic.stream(), AVAILABLE_NOW).awaitTermination()
    assert to_sorted_tuples(view.read().select("seq_no", "message_text")) == [
        (n, "original") for n in range(200)
    ]


def test_malformed_messages_are_quarantined_once_and_unchanged(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path / "data", MESSAGES)
    audit = views.MessageAudit(spark, f"{tmp_path}/view")
    source.deliver(awkward.TABLES[MESSAGES])
    source.catch_up(audit)
    uncommit_last_batch(audit.path)
    source.catch_up(audit)
    expected = [
        (offset, payload)
        for offset, _, payload in awkward.TABLES[MESSAGES]
        if payload in awkward.MALFORMED_PAYLOADS
    ]
    assert (
        to_sorted_tuples(audit.quarantine.read().select("message_offset", "payload"))
        == expected
    )


def test_product_lookup_handles_sparse_sequence_numbers(spark, tmp_path):
    seq_nos = [n << 30 for n in range(50)]
    holdout_df = make_df(
        spark, [(n, "", 0.0, "P", "1") for n in seq_nos], schemas.TEST_SET
    )
    source = IncrementalSource(spark, tmp_path / "data", PREDICTIONS)
    view = views.ProductSentiment(spark, f"{tmp_path}/view", holdout_df)
    source.deliver([(n, "text", "0", "negatif", 0, awkward.START) for n in seq_nos])
    source.catch_up(view)
    assert [(row["product_id"], row["total"]) for row in records(view.read())] == [
        ("P", 50)
    ]


def test_running_result_compacts_batches_and_prunes_old_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "_GRACE_BATCHES", 1)

    def make_sink():
        return sinks.RunningResult(
            spark,
            str(tmp_path),
            "n bigint",
            lambda df: df.agg(F.sum("n").alias("n")),
            3,
        )

    make_sink().add(make_df(spark, [(1,)], "n bigint"), 0)
    sink = make_sink()
    for batch_id in [1, 2, 2, 3, 5, 6, 7, 8, 8, 9]:
        sink.add(make_df(spark, [(10**batch_id,)], "n bigint"), batch_id)
    (tmp_path / "part=10").mkdir()

    assert to_sorted_tuples(make_sink().read()) == [(1_111_101_111,)]
    assert to_sorted_tuples(make_sink().read(before=9)) == [(111_101_111,)]
    expected_dirs = {"part=0", "snapshot=7", "part=8", "snapshot=9", "part=10"}
    assert {path.name for path in tmp_path.iterdir()} == expected_dirs
