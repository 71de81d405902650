"""Tests for atomic release and rollback of training runs."""

import pytest

from starsift.jobs import pages, publish
from starsift.jobs.export import RESULT_TABLES
from starsift.jobs.release import release_run, roll_back, load_served_run
from starsift.jobs.score import score_reviews
from starsift.jobs.train import build_training_corpus
from starsift.model.classifier import ModelSettings, fit_model, score
from starsift.plans import training
from starsift.plans.shared_sql import IS_VALID_REVIEW
from starsift.sources.models import ModelStore
from starsift.sources.topics import FolderTopic
from tests.helpers import records, make_reviews_df, sql, to_sorted_tuples


@pytest.fixture(scope="module")
def runs(spark):
    """Return two (model, corpus) pairs with different corpus sizes and opposite labels."""
    corpora = [
        build_training_corpus(
            make_reviews_df(
                spark, [(stale_score, "stale"), (tasty_score, "tasty")] * size
            )
        )
        for stale_score, tasty_score, size in (("1", "5", 40), ("5", "1", 120))
    ]
    return [
        (fit_model(corpus, ModelSettings(buckets=16)), corpus) for corpus in corpora
    ]


def test_release_updates_scoring_publishing_and_evaluation_page_atomically(
    spark, runs, tmp_path
):
    store_path = f"{tmp_path}/store"

    def get_served_state(stage: str) -> tuple:
        topic = FolderTopic(spark, f"{tmp_path}/{stage}")
        publish.publish_holdout(spark, store_path, topic)
        prediction = (
            score_reviews(make_reviews_df(spark, [("3", "stale")]), store_path)
            .first()
            .predicted_sentiment
        )
        return (
            prediction,
            topic.read().count(),
            to_sorted_tuples(pages.build_evaluation_page(spark, store_path)),
        )

    def fail_after_last_part(part: str) -> None:
        if part == "model_metrics":
            raise InterruptedError

    first_version = release_run(*runs[0], store_path)
    first_state = get_served_state("first")
    with pytest.raises(InterruptedError):
        release_run(*runs[1], store_path, on_part=fail_after_last_part)
    assert get_served_state("stopped") == first_state
    release_run(*runs[1], store_path)
    assert all(
        current != previous
        for current, previous in zip(get_served_state("second"), first_state)
    )
    assert (
        roll_back(spark, store_path) == first_version
        and get_served_state("rolled back") == first_state
    )
    with pytest.raises(LookupError):
        roll_back(spark, store_path)


def test_loaded_run_is_immutable_snapshot(spark, runs, tmp_path):
    store_path = str(tmp_path)
    snapshots = []
    for run in runs:
        release_run(*run, store_path)
        snapshots.append(load_served_run(spark, store_path))
    roll_back(spark, store_path)
    for snapshot, (_, corpus) in zip(snapshots, runs):
        test_size = corpus.where("split = 'test'").count()
        assert [snapshot.results.read(name).count() for name in RESULT_TABLES] == [
            test_size,
            test_size,
            1,
        ]
        assert (
            score(snapshot.model, snapshot.results.read("test_set"))
            .where("label = prediction")
            .count()
            == test_size
        )
    with pytest.raises(ValueError, match="never changes"):
        snapshots[0].results.replace("test_set", snapshots[1].results.read("test_set"))

    ModelStore(spark, store_path).save(runs[1][0])
    assert load_served_run(spark, store_path).results == snapshots[0].results


def test_served_run_is_consistent_at_every_stage_of_release_and_rollback(
    spark, data_dir
):
    rows_by_stage = {
        row.pop("moment"): row
        for row in records(training.release_and_roll_back(spark, data_dir))
    }
    assert list(rows_by_stage) == [
        "first",
        *(f"stopped_{n}" for n in range(1, 5)),
        "second",
        "rolled_back",
    ]
    for row, table in (
        (rows_by_stage.pop("second"), "recent_reviews"),
        (rows_by_stage["first"], "reviews"),
    ):
        valid_count_sql = f"SELECT count(*) FROM {table} WHERE {IS_VALID_REVIEW} AND product_id <> '' AND review_time <> ''"
        assert [(row["corpus_size"],)] == to_sorted_tuples(
            sql(data_dir, valid_count_sql)
        )
        assert (
            row["n_holdout"]
            == row["n_predictions"]
            == row["n_agreeing"]
            == row["test_size"]
            > 0
        )
    assert all(row == rows_by_stage["first"] for row in rows_by_stage.values())
