"""Tests for compacting the predictions table and storing result tables in other formats."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from starsift import schemas
from starsift.frames import create_empty_df
from starsift.jobs import pages, stores
from starsift.jobs.deploy import deploy
from starsift.jobs.export import ResultStore
from starsift.jobs.score import compact_predictions
from starsift.plans import exports, scoring
from starsift.sources import batches
from starsift.sources.folders import Folder
from starsift.sources.predictions import (
    current_predictions_table,
    open_predictions,
    predictions_table,
)
from starsift.sources.tables import TableFormat, open_table, table_path
from starsift.sources.topics import open_topic
from tests import awkward
from tests.helpers import (
    get_data_file_mtimes,
    make_df,
    read_with_external_readers,
    records,
    make_reviews_df,
    to_sorted_tuples,
)
from tests.stops import FAILURE_POINTS, stopped

PREDICTIONS = awkward.TABLES["streaming_predictions"]
EXPECTED_ROW_COUNTS = Counter(
    to_sorted_tuples(awkward.arrow_table(PREDICTIONS, schemas.STREAMING_PREDICTIONS))
)


@pytest.fixture
def path(tmp_path):
    return table_path(str(tmp_path), "streaming_predictions")


def _append(spark, path, numbers):
    table = predictions_table(spark, path)
    empty_df = create_empty_df(spark, schemas.SCORED_MESSAGES)
    for batch_no in numbers:
        batch_df = make_df(
            spark, PREDICTIONS[batch_no::6], schemas.STREAMING_PREDICTIONS
        ).coalesce(2)
        table.append(batch_df.unionByName(empty_df, allowMissingColumns=True), batch_no)
    return table


def _copies(spark, path) -> Counter:
    return Counter(
        read_with_external_readers(
            spark, path, create_empty_df(spark, schemas.STREAMING_PREDICTIONS).columns
        )
    )


def test_compaction_merges_files_and_preserves_rows_and_live_page(
    spark, path, tmp_path
):
    table = _append(spark, path, range(4))
    in_progress_file = table.journal / "arriving/batch=4/part-0.parquet"
    in_progress_file.write_text("still being written")
    before = to_sorted_tuples(table.read()), to_sorted_tuples(
        pages.build_live_page(spark, path)
    )

    assert compact_predictions(spark, path)
    assert (
        to_sorted_tuples(table.read()),
        to_sorted_tuples(pages.build_live_page(spark, path)),
    ) == before
    assert len(get_data_file_mtimes(path)) == 1 and in_progress_file.exists()
    files = set(tmp_path.rglob("*"))
    assert not compact_predictions(spark, path) and set(tmp_path.rglob("*")) == files

    _append(spark, path, range(6))
    assert _copies(spark, path) == EXPECTED_ROW_COUNTS


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(spark, path, moment):
    table = _append(spark, path, range(4))
    with stopped(moment):
        table.compact()
    _append(spark, path, range(3, 6)).compact()
    assert (
        _copies(spark, path) == EXPECTED_ROW_COUNTS
        and len(get_data_file_mtimes(path)) == 2
    )


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_rows_and_live_page_stay_consistent_after_interrupted_compaction(
    spark, path, moment
):
    table = _append(spark, path, range(2))
    table.compact()
    _append(spark, path, range(2, 4))
    before = to_sorted_tuples(table.read()), to_sorted_tuples(
        pages.build_live_page(spark, path)
    )
    with stopped(moment):
        table.compact()
    assert (
        to_sorted_tuples(table.read()),
        to_sorted_tuples(pages.fetch_live_page(spark, path)),
    ) == before


def test_summarise_retries_on_concurrent_compaction_but_propagates_query_errors(
    spark, path
):
    table = _append(spark, path, range(2))
    attempts = []
    expected = table.read().count()

    def compact_then_count(df):
        attempts.append(table.compact())
        return df.agg(F.count("*"))

    assert to_sorted_tuples(table.summarise(compact_then_count)) == [
        (expected,)
    ] and attempts == [True, False]
    with pytest.raises(Exception, match="no such summary"):
        table.summarise(
            lambda df: df.select(raise_error("no such summary").cast("int"))
        )


def test_reader_sees_consistent_snapshot_during_concurrent_rewrites(spark, path):
    table = _append(spark, path, range(2))
    table.compact()
    _append(spark, path, [2])
    expected = table.read().count()

    def rewrite_repeatedly() -> None:
        for version in range(4):
            table.rewrite(lambda df: df.withColumn("model_version", lit(version)))

    with ThreadPoolExecutor(1) as pool:
        rewrite_future = pool.submit(rewrite_repeatedly)
        while not rewrite_future.done():
            version_counts = predictions_table(spark, path).summarise(
                lambda df: df.groupBy("model_version").count()
            )
            assert [count for _, count in to_sorted_tuples(version_counts)] == [
                expected
            ]
        rewrite_future.result()


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_rewrite_of_current_predictions_can_be_retried(spark, path, moment):
    def relabel() -> None:
        open_predictions(spark, path).rewrite(
            lambda df: df.withColumn("predicted_sentiment", lit("neutre"))
        )

    predictions_df = make_df(
        spark, PREDICTIONS, schemas.STREAMING_PREDICTIONS
    ).withColumn("n_versions", lit(1))
    current_predictions_table(spark, path).merge(predictions_df, 0)
    keys = sorted({row[0] for row in PREDICTIONS})
    with stopped(moment):
        relabel()
    assert open_predictions(spark, path).read().count() == len(keys)
    relabel()
    assert read_with_external_readers(
        spark, path, ("seq_no", "predicted_sentiment")
    ) == [(key, "neutre") for key in keys]


@pytest.mark.parametrize("stream_stops", [False, True], ids=["race", "stop"])
def test_compaction_during_batch_commit_does_not_lose_or_duplicate_rows(
    spark, path, monkeypatch, stream_stops
):
    _append(spark, path, range(5))
    original_rename = Folder.rename

    def compact_after_first_file(self, target, missing_ok=False):
        original_rename(self, target, missing_ok)
        if "generation=" in target.path:
            monkeypatch.undo()
            assert compact_predictions(spark, path)
            if stream_stops:
                raise InterruptedError

    monkeypatch.setattr(Folder, "rename", compact_after_first_file)
    if stream_stops:
        with pytest.raises(InterruptedError):
            _append(spark, path, [5])
    _append(spark, path, [5])
    assert _copies(spark, path) == EXPECTED_ROW_COUNTS


def test_appends_and_compactions_can_run_concurrently(spark, path):
    with ThreadPoolExecutor(1) as pool:
        append_future = pool.submit(_append, spark, path, range(6))
        while not append_future.done():
            compact_predictions(spark, path)
        append_future.result()
    assert _copies(spark, path) == EXPECTED_ROW_COUNTS


def test_files_per_generation_are_bounded_without_compaction(spark, path, monkeypatch):
    monkeypatch.setattr(batches, "GENERATION_FILES", 4)
    _append(spark, path, range(5))
    assert sorted(
        Counter(name.partition("/")[0] for name in get_data_file_mtimes(path)).values()
    ) == [2, 4, 4]


def test_copy_results_syncs_current_rows_incrementally(spark, path, tmp_path):
    source = ResultStore(spark, str(tmp_path))
    target = ResultStore(spark, f"{tmp_path}/moved", TableFormat("json"))

    def copy_and_verify() -> dict[str, int]:
        stores.copy_results(source, target)
        target_table = predictions_table(
            spark, target.path(stores.STREAMED), target.table_format
        )
        assert to_sorted_tuples(target_table.read()) == to_sorted_tuples(
            predictions_table(spark, path).read()
        )
        return get_data_file_mtimes(target_table.folder.path)

    table = _append(spark, path, range(2))
    copy_and_verify()
    table.rewrite(lambda df: df.withColumn("predicted_sentiment", lit("backfilled")))
    table.compact()
    mtimes_before = copy_and_verify()
    _append(spark, path, [2])
    assert mtimes_before.items() < copy_and_verify().items()
    assert to_sorted_tuples(
        stores.reconcile_stores(source, target).select("n_lost").distinct()
    ) == [(0,)]


def test_copy_rejects_incomplete_compaction_without_side_effects(spark, path, tmp_path):
    table = _append(spark, path, range(2))
    with stopped("partition dropped"):
        table.compact()
    files = set(tmp_path.rglob("*"))
    with pytest.raises(RuntimeError, match="under way"):
        table.copy_to(f"{tmp_path}/moved", TableFormat("orc"))
    assert set(tmp_path.rglob("*")) == files


def test_downstream_consumer_reads_each_row_once_across_two_compactions(
    spark, awkward_dir, empty_dir
):
    rows = to_sorted_tuples(scoring.compact_predictions(spark, awkward_dir))
    assert {row[:6]: row[6:8] for row in rows} == {
        row: (n, n) for row, n in EXPECTED_ROW_COUNTS.items()
    }
    [(n_files_written, n_files_remaining)] = {row[8:] for row in rows}
    assert n_files_written >= 12 and n_files_remaining <= 2
    assert scoring.compact_predictions(spark, empty_dir).isEmpty()


def test_json_and_orc_stores_preserve_all_values(spark, awkward_dir):
    def profile_column(table_name: str, column_index: int, data_type: str) -> tuple:
        values = [row[column_index] for row in awkward.TABLES[table_name]]
        non_null_values = [value for value in values if value is not None]
        n_chars = sum(map(len, non_null_values)) if data_type == "string" else None
        return (
            len(values),
            len(values) - len(non_null_values),
            len({value if value == value else "NaN" for value in non_null_values}),
            n_chars,
            0,
        )

    expected = {
        (store, table_name, field.split()[0]): profile_column(
            table_name, column_index, field.split()[1]
        )
        for store in ("json", "orc")
        for table_name in (
            "test_set",
            "test_predictions",
            "model_metrics",
            "streaming_predictions",
        )
        for column_index, field in enumerate(schemas.TABLES[table_name].split(", "))
    }
    assert {
        row[:3]: row[3:]
        for row in to_sorted_tuples(exports.switch_result_store(spark, awkward_dir))
    } == expected


def test_reconciliation_counts_missing_rows_including_duplicates(spark):
    source_df = make_df(
        spark, [(1, "a"), (1, "a"), (1, "a"), (2, ""), (3, None)], "n int, text string"
    )
    target_df = make_df(spark, [(1, "a"), (2, None), (3, None)], "n int, text string")
    assert to_sorted_tuples(stores.reconcile_table(source_df, target_df)) == [
        ("n", 3, 0, 3, None, 3),
        ("text", 3, 2, 1, 1, 3),
    ]


def test_copy_results_is_idempotent_and_live_page_matches_source(
    spark, awkward_dir, tmp_path
):
    target = ResultStore(
        spark, str(tmp_path), TableFormat("json", {"compression": "gzip"})
    )
    for _ in range(2):
        stores.copy_results(ResultStore(spark, awkward_dir), target)
    assert all(name.endswith(".json.gz") for name in get_data_file_mtimes(tmp_path))
    assert to_sorted_tuples(
        pages.build_live_page(
            spark, target.path("streaming_predictions"), target.table_format
        )
    ) == to_sorted_tuples(
        pages.build_live_page(spark, table_path(awkward_dir, "streaming_predictions"))
    )


def test_deployment_runs_end_to_end_on_orc(spark, tmp_path):
    deployment = deploy(
        make_reviews_df(spark, [("1", "stale"), ("5", "tasty")] * 60),
        str(tmp_path),
        table_format=TableFormat("orc"),
    )
    rows = records(deployment.compare())
    assert rows and all(
        row["predicted_sentiment"] == row["offline_label"] for row in rows
    )
    assert not [
        name
        for name in get_data_file_mtimes(tmp_path)
        if name.endswith(".parquet") and "/stages/" not in name
    ]


def test_topic_archive_accepts_format_and_options(spark, awkward_dir, tmp_path):
    topic = open_topic(spark, f"{tmp_path}/topic?format=json&compression=gzip")
    messages_df = open_table(spark, awkward_dir, "review_messages")
    topic.publish(messages_df)
    assert to_sorted_tuples(
        topic.read().select(*messages_df.columns)
    ) == to_sorted_tuples(messages_df)
