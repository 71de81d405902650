import logging
import os
import shutil
import threading
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from starsift import schemas
from starsift.functions.labels import CLASS_NAMES
from starsift.jobs import pages
from starsift.jobs.rehearsals import streams as rehearsals
from starsift.jobs.score import backfill, compact_predictions, start_feed, start_scoring
from starsift.model.classifier import fit_model, score_text, train_on_reviews
from starsift.operators.corpus import build_corpus, drop_incomplete_reviews
from starsift.operators.messages import FEED_COLUMNS, decode_feed, decode_messages
from starsift.plans import scoring as plans
from starsift.sources.batches import BatchLog
from starsift.sources.models import ModelStore
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import open_table, stream_files, table_path
from starsift.sources.topics import ArchivedTopic, FolderTopic
from starsift.streaming.runner import AVAILABLE_NOW
from starsift.streaming.scoring import score_messages
from starsift.streaming.views import Counters
from tests import awkward
from tests.helpers import (
    get_data_file_mtimes,
    uncommit_last_batch,
    make_df,
    majority_class_share,
    records,
    make_reviews_df,
    to_sorted_tuples,
)
from tests.stops import stopped

COLUMNS = (
    "message_offset",
    "seq_no",
    "short_text",
    "score",
    "predicted_sentiment",
    "sentiment_value",
)


@pytest.fixture
def topic(spark, awkward_dir):
    """Return a topic that delivers the edge-case messages in three micro-batches."""
    return ArchivedTopic(
        spark, table_path(awkward_dir, "review_messages"), files_per_batch=1
    )


@pytest.fixture(scope="module")
def contrary_model(spark):
    """Return a model that always predicts the neutral class."""
    return fit_model(build_corpus(make_reviews_df(spark, [("3", "anything")] * 5)))


def _run_scoring_stream(spark, topic, model_path, base_dir, **options):
    start_scoring(
        spark, topic, model_path, f"{base_dir}/table", interval=AVAILABLE_NOW, **options
    ).awaitTermination()
    return predictions_table(spark, f"{base_dir}/table").read()


def _send(spark, topic, *texts):
    topic.publish(
        make_df(
            spark, [(f'{{"text": "{text}"}}',) for text in texts], "payload string"
        ).coalesce(1)
    )


def test_stream_output_feed_and_reports_match_batch_scoring(
    spark, topic, model, model_path, tmp_path
):
    reports = []
    feed = FolderTopic(spark, f"{tmp_path}/feed")
    stored_df = _run_scoring_stream(
        spark, topic, model_path, tmp_path, feed=feed, on_batch=reports.append
    )

    assert to_sorted_tuples(stored_df.select(*COLUMNS)) == to_sorted_tuples(
        score_messages(model, topic.read()).select(*COLUMNS)
    )
    assert to_sorted_tuples(decode_feed(feed.read())) == to_sorted_tuples(
        stored_df.select(*FEED_COLUMNS.values())
    )
    assert [(report.batch_no, report.model_version) for report in reports] == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]
    assert sum(report.n_rows for report in reports) == len(
        awkward.TABLES["review_messages"]
    )
    assert sum(report.n_unreadable for report in reports) == len(
        awkward.MALFORMED_PAYLOADS
    )


def test_scores_full_text_but_stores_truncated_text(spark, model_path, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    _send(
        spark,
        topic,
        "." * 200 + "awful stale waste " * 9,
        "." * 200 + "great delicious love " * 9,
    )
    stored_df = _run_scoring_stream(spark, topic, model_path, tmp_path).select(
        "short_text", "predicted_sentiment"
    )
    assert to_sorted_tuples(stored_df) == [
        ("." * 150, "negatif"),
        ("." * 150, "positif"),
    ]


def test_batch_replay_and_idle_restart_leave_data_files_unchanged(
    spark, topic, model_path, tmp_path
):
    _run_scoring_stream(spark, topic, model_path, tmp_path, feed=f"{tmp_path}/feed")
    mtimes_before = get_data_file_mtimes(tmp_path)
    reports = []
    uncommit_last_batch(tmp_path / "table")
    for _ in range(2):
        _run_scoring_stream(
            spark,
            topic,
            model_path,
            tmp_path,
            feed=f"{tmp_path}/feed",
            on_batch=reports.append,
        )
    assert [report.batch_no for report in reports] == [2]
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_partially_written_batch_is_rewritten_on_restart(
    spark, topic, model, model_path, tmp_path, monkeypatch
):
    def fail_log_append(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(BatchLog, "append", fail_log_append)
        _run_scoring_stream(spark, topic, model_path, tmp_path)
    assert not get_data_file_mtimes(tmp_path / "table")
    journal = tmp_path / "table.journal"
    shutil.copytree(
        journal / "arriving/batch=0",
        journal / "log/batch_no=0",
        ignore=shutil.ignore_patterns("_*"),
    )

    expected = to_sorted_tuples(score_messages(model, topic.read()).select(*COLUMNS))
    assert (
        to_sorted_tuples(
            _run_scoring_stream(spark, topic, model_path, tmp_path).select(*COLUMNS)
        )
        == expected
    )
    assert (
        to_sorted_tuples(
            predictions_table(spark, f"{tmp_path}/table").log.read().select(*COLUMNS)
        )
        == expected
    )


def test_batch_metrics_trigger_no_extra_spark_jobs(spark, topic, model_path, tmp_path):
    def run_and_count_jobs() -> tuple[list, int]:
        reports = []
        query = start_scoring(
            spark,
            topic,
            model_path,
            f"{tmp_path}/table",
            interval=AVAILABLE_NOW,
            on_batch=reports.append,
        )
        query.awaitTermination()
        return reports, len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    reports, n_jobs = run_and_count_jobs()
    assert n_jobs == 2 * len(reports), "one write for the table and one for its log"
    uncommit_last_batch(tmp_path / "table")
    assert run_and_count_jobs() == (reports[-1:], 0)


def test_feed_failure_is_logged_without_stopping_stream(
    spark, awkward_dir, tmp_path, caplog
):
    (tmp_path / "feed").write_text("a file stands where the feed's folder should be")
    source_path = table_path(awkward_dir, "streaming_predictions")
    predictions_df = stream_files(
        spark, source_path, "parquet", schemas.STREAMING_PREDICTIONS, files_per_batch=1
    )
    with caplog.at_level(logging.ERROR, "starsift"):
        start_feed(
            predictions_df, f"{tmp_path}/table", f"{tmp_path}/feed", AVAILABLE_NOW
        ).awaitTermination()
    assert caplog.text.count("the feed did not take it") == 1
    stored_df = spark.read.parquet(f"{tmp_path}/table").select(*predictions_df.columns)
    assert to_sorted_tuples(stored_df) == to_sorted_tuples(
        open_table(spark, awkward_dir, "streaming_predictions")
    )


def test_scoring_feed_catches_up_after_outage(spark, topic, model_path, tmp_path):
    (tmp_path / "feed").write_text("a file stands where the feed's folder should be")
    feed = FolderTopic(spark, f"{tmp_path}/feed")
    _run_scoring_stream(spark, topic, model_path, tmp_path, feed=feed)
    (tmp_path / "feed").unlink()
    stored_df = _run_scoring_stream(spark, topic, model_path, tmp_path, feed=feed)
    assert to_sorted_tuples(decode_feed(feed.read())) == to_sorted_tuples(
        stored_df.select(*FEED_COLUMNS.values())
    )


def test_new_table_rejects_journal_of_deleted_table(spark, model_path, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    _send(spark, topic, "tea")
    _run_scoring_stream(spark, topic, model_path, tmp_path)
    shutil.rmtree(tmp_path / "table")
    with pytest.raises(StreamingQueryException, match="another table"):
        _run_scoring_stream(spark, topic, model_path, tmp_path)


def test_new_table_can_reuse_existing_feed(spark, model_path, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    feed = FolderTopic(spark, f"{tmp_path}/feed")
    _send(spark, topic, "tea")
    for name in ("first", "second"):
        _run_scoring_stream(spark, topic, model_path, tmp_path / name, feed=feed)
    assert feed.read().count() == 2


def test_empty_batches_are_skipped(spark, empty_dir, model_path, tmp_path):
    reports = []
    stored_df = _run_scoring_stream(
        spark,
        table_path(empty_dir, "review_messages"),
        model_path,
        tmp_path,
        on_batch=reports.append,
    )
    assert stored_df.isEmpty() and not reports and not get_data_file_mtimes(tmp_path)


def test_existing_table_without_checkpoint_is_rejected(
    spark, topic, model_path, tmp_path
):
    (tmp_path / "table" / "generation=0").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        _run_scoring_stream(spark, topic, model_path, tmp_path)


def test_running_stream_waits_for_model_and_updates_pages_and_views(
    spark, model, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    predictions_path = f"{tmp_path}/table"
    save_timer = threading.Timer(
        1, ModelStore(spark, f"{tmp_path}/model").save, [model]
    )
    save_timer.start()
    query = start_scoring(
        spark,
        topic,
        f"{tmp_path}/model",
        predictions_path,
        interval="100 milliseconds",
        wait_seconds=120,
    )
    counters = Counters(spark, f"{tmp_path}/counters")
    try:
        for n_sent in (2, 4):
            _send(spark, topic, "great", "awful")
            query.processAllAvailable()
            assert (
                pages.build_live_page(spark, predictions_path)
                .where("name = 'total'")
                .first()
                .amount
                == n_sent
            )
            counters.start(
                predictions_table(spark, predictions_path).stream(), AVAILABLE_NOW
            ).awaitTermination()
            assert counters.read().first().total == n_sent
    finally:
        query.stop()


def test_mid_batch_restart_stores_each_message_exactly_once(
    spark, topic, model, model_path, tmp_path
):
    stored_df = rehearsals.simulate_restart(topic.read(), model_path, str(tmp_path))
    assert to_sorted_tuples(stored_df.select(*COLUMNS)) == to_sorted_tuples(
        score_messages(model, topic.read()).select(*COLUMNS)
    )
    assert to_sorted_tuples(stored_df.select("run_no").distinct()) == [(1,), (2,)]


def test_predictions_match_recorded_model_version(
    spark, topic, model, contrary_model, tmp_path
):
    stored_df = rehearsals.simulate_model_swap(
        topic.read(), model, contrary_model, str(tmp_path)
    )
    versions = [
        version
        for _, version in to_sorted_tuples(
            stored_df.select("batch_no", "model_version").distinct()
        )
    ]
    assert versions == sorted(versions) and set(versions) == {1, 2}
    assert stored_df.count() == topic.read().count()
    for version, expected_model in {1: model, 2: contrary_model}.items():
        scored_rows = set(
            to_sorted_tuples(
                score_messages(expected_model, topic.read()).select(*COLUMNS)
            )
        )
        assert (
            set(
                to_sorted_tuples(
                    stored_df.where(col("model_version") == version).select(*COLUMNS)
                )
            )
            < scored_rows
        )


@pytest.mark.parametrize("moment", ["half written", "partition dropped"])
def test_stream_and_backfill_recover_from_interrupted_backfill(
    spark, model, contrary_model, tmp_path, moment
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    model_store = ModelStore(spark, f"{tmp_path}/model")
    model_store.save(contrary_model)
    for texts in (["awful stale waste"] * 2, ["great delicious love"]):
        _send(spark, topic, *texts)
        _run_scoring_stream(spark, topic, f"{tmp_path}/model", tmp_path)
    model_store.save(model)

    with stopped(moment):
        backfill(spark, f"{tmp_path}/table", f"{tmp_path}/model")
    _send(spark, topic, "awful stale waste")
    _run_scoring_stream(spark, topic, f"{tmp_path}/model", tmp_path)

    backfilled_df = backfill(spark, f"{tmp_path}/table", f"{tmp_path}/model")
    assert to_sorted_tuples(
        backfilled_df.select(
            "batch_no", "old_sentiment", "predicted_sentiment", "model_version"
        )
    ) == [
        (0, "neutre", "negatif", 2),
        (0, "neutre", "negatif", 2),
        (1, "neutre", "positif", 2),
        (2, None, "negatif", 2),
    ]


def test_view_counts_stay_correct_after_compaction_and_backfill(
    spark, model_path, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    table = predictions_table(spark, f"{tmp_path}/table")
    counters = Counters(spark, f"{tmp_path}/counters")
    for n_sent, run_maintenance in {
        2: compact_predictions,
        4: lambda *args: backfill(*args, model_path),
    }.items():
        _send(spark, topic, "great", "awful")
        _run_scoring_stream(spark, topic, model_path, tmp_path)
        run_maintenance(spark, f"{tmp_path}/table")
        counters.start(table.stream(), AVAILABLE_NOW).awaitTermination()
        assert counters.read().first().total == table.read().count() == n_sent


def test_batch_is_read_once_and_month_old_file_is_scored(spark, model_path, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    _send(spark, topic, "new", "new")
    query = start_scoring(
        spark,
        topic,
        model_path,
        f"{tmp_path}/table",
        f"{tmp_path}/feed",
        interval=AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2

    restored_file = tmp_path / "topic" / "restored.txt"
    restored_file.write_text('{"text": "old"}')
    os.utime(restored_file, (restored_file.stat().st_mtime - 30 * 86_400,) * 2)
    assert to_sorted_tuples(
        _run_scoring_stream(spark, topic, model_path, tmp_path).select("short_text")
    ) == [("new",), ("new",), ("old",)]


def test_backfill_updates_only_predictions(spark, awkward_dir):
    backfilled_df = plans.backfill_predictions(spark, awkward_dir)
    original_df = open_table(spark, awkward_dir, "streaming_predictions")
    unchanged_columns = ("seq_no", "stored_at", "short_text", "score")
    assert to_sorted_tuples(
        backfilled_df.select(*unchanged_columns, "old_sentiment")
    ) == to_sorted_tuples(original_df.select(*unchanged_columns, "predicted_sentiment"))
    model = train_on_reviews(
        drop_incomplete_reviews(open_table(spark, awkward_dir, "reviews"))
    )
    for row in records(score_text(model, backfilled_df, "short_text")):
        assert (
            row["sentiment_value"]
            == row["prediction"]
            == CLASS_NAMES.index(row["predicted_sentiment"])
        )


@pytest.mark.parametrize(
    "plan",
    [
        plans.stream_scoring_job,
        plans.stream_score,
        plans.stream_scoring_restart,
        plans.stream_model_swap,
    ],
)
def test_streaming_predictions_beat_majority_baseline(spark, data_dir, plan):
    messages_df = decode_messages(open_table(spark, data_dir, "review_messages"))
    labels_by_offset = dict(
        to_sorted_tuples(messages_df.select("message_offset", "score"))
    )
    rows = records(plan(spark, data_dir))
    assert Counter(row["message_offset"] for row in rows) == Counter(
        labels_by_offset.keys()
    )
    assert all(row.get("times_stored", 1) == 1 for row in rows)
    pairs = [
        (labels_by_offset[row["message_offset"]], str(row["sentiment_value"]))
        for row in rows
    ]
    labelled = [
        (label, prediction) for label, prediction in pairs if label in ("0", "1", "2")
    ]
    accuracy = sum(label == prediction for label, prediction in labelled) / len(
        labelled
    )
    assert accuracy > majority_class_share(label for label, _ in labelled) + 0.05
