"""Tests for model serving, promotion and text cleaner compatibility."""

import shutil

import pytest

from starsift import schemas
from starsift.jobs import ingest, train
from starsift.jobs.export import RESULT_TABLES, get_released_results
from starsift.jobs.score import score_reviews, start_scoring
from starsift.model.classifier import ModelSettings
from starsift.operators.messages import decode_messages
from starsift.plans import scoring, training
from starsift.sources.models import ModelStore, CleanerMismatchError
from starsift.sources.tables import open_table
from starsift.streaming.runner import AVAILABLE_NOW
from tests.helpers import (
    make_df,
    majority_class_share,
    records,
    make_reviews_df,
    to_sorted_tuples,
)

SMALL_MODEL_SETTINGS = ModelSettings(buckets=64)


def _assert_beats_baseline(spark, data_dir, rows) -> None:
    labels_by_offset = dict(
        to_sorted_tuples(
            decode_messages(open_table(spark, data_dir, "review_messages")).select(
                "message_offset", "score"
            )
        )
    )
    assert sorted(row["message_offset"] for row in rows) == sorted(labels_by_offset)
    pairs = [
        (labels_by_offset[row["message_offset"]], str(row["sentiment_value"]))
        for row in rows
    ]
    labelled = [pair for pair in pairs if pair[0] in ("0", "1", "2")]
    assert sum(label == prediction for label, prediction in labelled) / len(
        labelled
    ) > majority_class_share(label for label, _ in labelled)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in rows)


def test_word_pairs_returns_lowercase_bigrams():
    texts = ["Not good, don't!", "one", None, "A<br />b2 İc"]
    assert list(map(scoring.word_pairs, texts)) == [
        "not_good good_don't",
        "",
        "",
        "a_b2 b2_c",
    ]


def test_serving_requires_same_cleaner_as_training(spark, tmp_path):
    reviews_df = make_reviews_df(spark, [("1", "not good"), ("5", "good, not")] * 60)
    train.fit_and_release(
        reviews_df,
        f"{tmp_path}/model",
        SMALL_MODEL_SETTINGS,
        cleaner=scoring.word_pairs,
    )
    exported_df = (
        get_released_results(spark, f"{tmp_path}/model")
        .read("test_set")
        .select("clean_text")
        .distinct()
    )
    assert to_sorted_tuples(exported_df) == [("good_not",), ("not_good",)]
    scored_df = score_reviews(
        reviews_df, f"{tmp_path}/model", scoring.word_pairs
    ).select("score", "predicted_sentiment")
    assert to_sorted_tuples(scored_df.distinct()) == [
        ("1", "negatif"),
        ("5", "positif"),
    ]

    def word_pairs(text):
        return text

    for mismatched_cleaner in (None, word_pairs):
        with pytest.raises(CleanerMismatchError):
            score_reviews(reviews_df, f"{tmp_path}/model", mismatched_cleaner)
        with pytest.raises(CleanerMismatchError):
            start_scoring(
                spark,
                f"{tmp_path}/topic",
                f"{tmp_path}/model",
                f"{tmp_path}/table",
                interval=AVAILABLE_NOW,
                cleaner=mismatched_cleaner,
            )
    assert not (tmp_path / "table").exists()


def test_stream_matches_offline_predictions_with_custom_cleaner(spark, data_dir):
    rows = records(scoring.own_cleaner_job(spark, data_dir))
    texts_by_offset = dict(
        to_sorted_tuples(
            decode_messages(open_table(spark, data_dir, "review_messages")).select(
                "message_offset", "message_text"
            )
        )
    )
    assert all(
        row["clean_text"] == scoring.word_pairs(texts_by_offset[row["message_offset"]])
        for row in rows
    )
    assert all(row["sentiment_value"] == row["offline_value"] for row in rows)
    _assert_beats_baseline(spark, data_dir, rows)


def test_unversioned_model_is_served_unmodified_and_rejected_if_incomplete(
    spark, model, tmp_path
):
    model.write().session(spark).save(f"{tmp_path}/plain")
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert (
        score_reviews(
            make_reviews_df(spark, [("1", "Awful, stale!")]), f"{tmp_path}/plain"
        )
        .first()
        .predicted_sentiment
        == "negatif"
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before

    last_stage = max((tmp_path / "plain" / "stages").iterdir())
    for missing_dir in (last_stage / "data", last_stage):
        shutil.rmtree(missing_dir)
        with pytest.raises(FileNotFoundError):
            ModelStore(spark, f"{tmp_path}/plain").load()


def test_imported_model_matches_original_predictions(spark, data_dir):
    rows = records(scoring.adopt_saved_model(spark, data_dir))
    assert all(row["sentiment_value"] == row["original_value"] for row in rows)
    assert all(
        abs(row["confidence"] - row["original_confidence"]) < 1e-9 for row in rows
    )
    _assert_beats_baseline(spark, data_dir, rows)


def test_candidate_is_promoted_only_if_it_beats_incumbent(spark, tmp_path):
    reviews_path = f"{tmp_path}/reviews"
    store_path = f"{tmp_path}/store"
    reviews_df = make_reviews_df(
        spark, [("5", "tasty"), ("5", "fresh"), ("3", "fine")] * 50
    )
    ingest.load_reviews(reviews_df, reviews_path)
    train.fit_and_release(reviews_df, store_path, SMALL_MODEL_SETTINGS)

    def retrain(stars: str, text: str, first_id: int) -> tuple:
        lines = [
            (n, "later.csv", f"{n},P,U,N,0,0,{stars},1,S,{text}")
            for n in range(first_id, first_id + 100)
        ]
        rows = records(
            train.retrain_and_promote(
                reviews_path,
                make_df(spark, lines, schemas.REVIEW_LINES),
                store_path,
                SMALL_MODEL_SETTINGS,
            )
        )
        released_results = [
            to_sorted_tuples(get_released_results(spark, store_path).read(name))
            for name in RESULT_TABLES
        ]
        return (
            {row["model_role"]: row for row in rows},
            ModelStore(spark, store_path).current_version(),
            released_results,
        )

    promotion_report, version, released_results = retrain("1", "mouldy", 1000)
    assert (
        promotion_report["incumbent"]["corpus_size"],
        promotion_report["candidate"]["corpus_size"],
        version,
    ) == (150, 250, 2)
    assert (
        promotion_report["candidate"]["serving"]
        and promotion_report["candidate"]["n_only_correct"]
        > 0
        == promotion_report["incumbent"]["n_only_correct"]
    )
    assert sum(released_results[2][0][-3:]) == 250

    tie_report, *state_after_tie = retrain("5", "tasty", 2000)
    assert (
        tie_report["incumbent"]["serving"]
        and not tie_report["candidate"]["serving"]
        and state_after_tie == [2, released_results]
    )
    assert train.open_promotions_table(spark, store_path).read().count() == 4


def test_retraining_evaluates_both_models_on_same_holdout(spark, data_dir):
    candidate, incumbent = sorted(
        records(training.retrain_and_promote(spark, data_dir)),
        key=lambda row: row["model_role"],
    )
    assert (
        candidate["n_judged"] == incumbent["n_judged"]
        and 0.08 < candidate["n_judged"] / candidate["corpus_size"] < 0.12
    )
    assert (
        candidate["n_correct"] - candidate["n_only_correct"]
        == incumbent["n_correct"] - incumbent["n_only_correct"]
    )
    assert (
        candidate["serving"]
        == (candidate["n_correct"] > incumbent["n_correct"])
        != incumbent["serving"]
    )
    assert all(
        0.77 < row["train_size"] / row["corpus_size"] < 0.83
        for row in (candidate, incumbent)
    )
    assert candidate["corpus_size"] > incumbent["corpus_size"]


def test_tuning_replaces_served_model_at_given_path(spark, model, tmp_path):
    ModelStore(spark, str(tmp_path)).save(model)
    train.tune(
        make_reviews_df(spark, [("1", "stale"), ("5", "tasty")] * 60),
        str(tmp_path),
        buckets=(32,),
        strengths=(0.1,),
    )
    version, best_model = ModelStore(spark, str(tmp_path)).load()
    assert (version, best_model.stages[2].getNumFeatures()) == (2, 32)


def test_training_corpus_excludes_reviews_with_empty_product_or_time(spark):
    rows = [
        (n, product, "u", "n", "0", "0", "5", time, None, "tea")
        for n, (product, time) in enumerate([("P", "1"), ("", "1"), ("P", "")])
    ]
    assert to_sorted_tuples(
        train.build_training_corpus(make_df(spark, rows, schemas.REVIEWS)).select(
            "review_id"
        )
    ) == [(0,)]
