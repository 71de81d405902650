import json

import numpy as np
import pytest

from starsift.jobs.score import score_reviews
from starsift.model.classifier import (
    ModelSettings,
    fit_model,
    get_weight_matrix,
    with_weights,
)
from starsift.operators.corpus import build_corpus
from starsift.plans import scoring
from starsift.sources.models import ModelStore
from starsift.sources.topics import FolderTopic
from starsift.streaming.learning import IncrementalLearner
from starsift.streaming.runner import AVAILABLE_NOW
from tests.helpers import (
    uncommit_last_batch,
    make_df,
    records,
    make_reviews_df,
    to_sorted_tuples,
)

BUCKETS = 256


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    reviews = [
        ("1", "stale"),
        ("3", "okay"),
        ("5", "tasty"),
        ("5", "tasty tea"),
        ("5", "okay"),
        ("5", "stale tasty"),
    ]
    model = fit_model(
        build_corpus(make_reviews_df(spark, reviews * 5)),
        ModelSettings(BUCKETS, regularisation=0.1),
    )
    path = str(tmp_path_factory.mktemp("small_model"))
    ModelStore(spark, path).save(model)
    return model, path


def _train_on_batch(spark, model_path, base_dir, labelled_texts):
    """Publish a batch of messages, if any, and process the topic with a new learner instance."""
    topic = FolderTopic(spark, f"{base_dir}/topic")
    payloads = [
        (json.dumps({"score": label, "text": text}),) for label, text in labelled_texts
    ]
    if payloads:
        topic.publish(make_df(spark, [*payloads, ("no message",)], "payload string"))
    learner = IncrementalLearner(spark, model_path, f"{base_dir}/learner")
    learner.start(topic.stream(), AVAILABLE_NOW).awaitTermination()
    return learner


def test_gradient_step_uses_labelled_messages_exactly_once(
    spark, small_model, tmp_path
):
    model, path = small_model
    labelled = [
        ("0", "stale stale tea"),
        ("2", "okay tea"),
        ("1", "unheard"),
        ("0", "tasty"),
    ]
    learner = _train_on_batch(
        spark, path, tmp_path, [*labelled, ("5", "stars not class"), (None, None)]
    )

    x = np.zeros((len(labelled), BUCKETS + 1))
    for row, (_, text) in zip(x, labelled):
        np.add.at(row, [model.stages[2].indexOf(word) for word in text.split()], 1)
    x *= np.append(model.stages[3].idf.toArray(), 0)
    x[:, -1] = 1
    initial_weights = learner.weights(before=0)
    probabilities = np.exp(x @ initial_weights) / np.exp(x @ initial_weights).sum(
        axis=1, keepdims=True
    )
    errors = probabilities - np.eye(3)[[int(label) for label, _ in labelled]]
    expected = initial_weights - (x.T @ errors) / (
        x.T @ x.sum(axis=1, keepdims=True) / 2 + 20
    )
    np.testing.assert_allclose(learner.weights(), expected, atol=1e-12)

    [first_batch] = records(learner.progress())
    assert (first_batch["n_messages"], first_batch["n_labelled"]) == (7, 4)
    assert first_batch["log_loss"] == pytest.approx(first_batch["frozen_log_loss"])

    uncommit_last_batch(tmp_path / "learner")
    np.testing.assert_allclose(
        _train_on_batch(spark, path, tmp_path, []).weights(), expected, atol=1e-12
    )


def test_learner_scores_new_word_before_training_on_it(spark, small_model, tmp_path):
    for _ in range(3):
        learner = _train_on_batch(
            spark, small_model[1], tmp_path, [("0", "yuck"), ("2", "tasty")] * 20
        )
    batches = sorted(records(learner.progress()), key=lambda row: row["batch_no"])
    assert [batch["frozen_accuracy"] for batch in batches] == [0.5] * 3
    assert (batches[0]["accuracy"], batches[-1]["accuracy"]) == (0.5, 1.0)
    assert batches[0]["log_loss"] > batches[1]["log_loss"] > batches[2]["log_loss"]


def test_save_and_load_preserve_custom_weights_exactly(spark, small_model, tmp_path):
    weights = np.random.default_rng(1).normal(size=(BUCKETS + 1, 3))
    store = ModelStore(spark, str(tmp_path))
    store.save(with_weights(spark, small_model[0], weights))
    np.testing.assert_array_equal(get_weight_matrix(store.load()[1]), weights)


def test_learner_pins_base_model_and_exports_updated_model(
    spark, small_model, tmp_path
):
    model_path = str(tmp_path / "model")
    store = ModelStore(spark, model_path)
    store.save(small_model[0])
    _train_on_batch(spark, model_path, tmp_path, [("0", "yuck"), ("2", "tasty")] * 50)
    store.save(
        fit_model(
            build_corpus(make_reviews_df(spark, [("5", "yuck"), ("1", "tea")])),
            ModelSettings(BUCKETS // 2),
        )
    )
    _train_on_batch(spark, model_path, tmp_path, [("0", "yuck"), ("2", "tasty")] * 50)
    learner = _train_on_batch(spark, model_path, tmp_path, [(None, "unlabelled")])

    store.save(learner.model())
    scored = score_reviews(
        make_reviews_df(spark, [("5", "Yuck!"), ("1", "Tasty.")]), model_path
    )
    assert to_sorted_tuples(scored.select("review_text", "predicted_sentiment")) == [
        ("Tasty.", "positif"),
        ("Yuck!", "negatif"),
    ]


def test_incremental_training_reduces_loss_on_unseen_messages(spark, data_dir):
    batches = records(scoring.stream_incremental_training(spark, data_dir))
    assert len(batches) == 5 and sum(batch["n_messages"] for batch in batches) == 1500
    assert sum(batch["log_loss"] for batch in batches) < sum(
        batch["frozen_log_loss"] for batch in batches
    )


def test_learner_adapts_to_vocabulary_drift_and_distinguishes_stars_from_classes(
    spark, data_dir
):
    batches = sorted(
        records(scoring.stream_drift_training(spark, data_dir)),
        key=lambda batch: batch["batch_no"],
    )
    assert sum(batch["n_labelled"] for batch in batches) > 0.9 * sum(
        batch["n_messages"] for batch in batches
    )
    assert batches[0]["accuracy"] == batches[0]["frozen_accuracy"] > 0.7
    assert batches[-1]["log_loss"] < batches[-1]["frozen_log_loss"]
