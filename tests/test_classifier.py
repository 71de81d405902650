import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Tokenizer
from pyspark.sql.functions import col

from starsift.functions.labels import CLASS_NAMES
from starsift.jobs.score import score_reviews
from starsift.model.classifier import (
    ModelSettings,
    fit_model,
    score,
    score_text,
    train_on_reviews,
)
from starsift.operators.corpus import build_corpus, with_split
from starsift.plans import features, training
from starsift.sources.models import ModelStore
from starsift.sources.tables import open_table
from tests import awkward
from tests.helpers import (
    clean,
    make_df,
    majority_class_share,
    records,
    make_reviews_df,
    to_sorted_tuples,
)


def test_held_out_accuracy_beats_majority_class_baseline(spark, data_dir):
    rows = records(training.score_held_out(spark, data_dir))
    assert len(rows) == build_corpus(open_table(spark, data_dir, "reviews")).count()
    for row in rows:
        probabilities = [row[f"p_{name}"] for name in CLASS_NAMES]
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) >= 0
        assert probabilities[int(row["prediction"])] == max(probabilities)
    for split in ("validation", "test"):
        held_out = [row for row in rows if row["split"] == split]
        accuracy = sum(row["label"] == row["prediction"] for row in held_out) / len(
            held_out
        )
        assert accuracy > majority_class_share(row["label"] for row in held_out) + 0.05
        assert {row["prediction"] for row in held_out} == {0, 1, 2}


def test_fit_from_cached_counts_matches_mllib_pipeline(spark, data_dir, model):
    train_df = with_split(build_corpus(open_table(spark, data_dir, "reviews"))).where(
        "split = 'train'"
    )
    stages = [
        *ModelSettings().text_steps(),
        IDF(inputCol="term_counts", outputCol="features"),
    ]
    reference_model = Pipeline(stages=[*stages, LogisticRegression(maxIter=10)]).fit(
        train_df
    )
    assert model.stages[3].numDocs == train_df.count()
    assert model.stages[3].docFreq == reference_model.stages[3].docFreq
    weights = [
        pipeline.stages[4].coefficientMatrix.toArray()
        for pipeline in (model, reference_model)
    ]
    np.testing.assert_allclose(*weights, atol=1e-6)


def test_sentiment_mix_matches_test_split_counts(spark, data_dir, model):
    corpus = records(
        score(model, with_split(build_corpus(open_table(spark, data_dir, "reviews"))))
    )
    test_pairs = [
        (row["label"], row["prediction"]) for row in corpus if row["split"] == "test"
    ]
    expected = [
        (
            name,
            sum(row["label"] == n for row in corpus),
            sum(label == n for label, _ in test_pairs),
            sum(prediction == n for _, prediction in test_pairs),
            test_pairs.count((n, n)),
        )
        for n, name in enumerate(CLASS_NAMES)
    ]
    assert (
        to_sorted_tuples(training.held_out_sentiment_mix(spark, data_dir)) == expected
    )


def test_scoring_handles_edge_cases_and_depends_only_on_cleaned_text(spark, model):
    texts = awkward.TEXTS + ["tasty fresh tea", "TASTY, fresh; TEA4"]
    results = defaultdict(set)
    for row in records(
        score_text(model, make_df(spark, zip(texts), "raw string"), "raw")
    ):
        assert row["prediction"] in (0, 1, 2)
        results[clean(row["raw"])].add(tuple(row["probability"]))
    assert len(results) < len(texts) and all(
        len(probabilities) == 1 for probabilities in results.values()
    )


@pytest.mark.parametrize("scores", ["1", "13"])
def test_model_has_three_classes_when_training_data_has_fewer(spark, scores):
    corpus = build_corpus(
        make_reviews_df(
            spark,
            [(stars, {"1": "stale", "3": "okay"}[stars]) for stars in scores * 10],
        )
    )
    for row in records(score(fit_model(corpus), corpus)):
        assert len(row["probability"]) == 3 and row["prediction"] == row["label"]


def test_model_uses_custom_stop_words(spark):
    corpus = build_corpus(
        make_reviews_df(spark, [("1", "not good"), ("5", "good")] * 10)
    )
    assert score(fit_model(corpus), corpus).select("prediction").distinct().count() == 1
    custom_model = fit_model(corpus, ModelSettings(stop_words=("the",)))
    assert (
        score(custom_model, corpus).where(col("prediction") != col("label")).isEmpty()
    )


def test_training_rejects_empty_corpus(spark):
    with pytest.raises(ValueError, match="no reviews"):
        train_on_reviews(make_reviews_df(spark, [("n/a", "text")]))


def test_exported_weights_classify_exported_features(spark, data_dir):
    weight_rows = to_sorted_tuples(training.classifier_weights(spark, data_dir))
    assert [row[0] for row in weight_rows] == list(range(-1, 10_000)) and weight_rows[
        0
    ][1] is None
    train_df = open_table(spark, data_dir, "scored_reviews").where("split = 'train'")
    labels = dict(to_sorted_tuples(train_df.select("review_id", "label")))
    unused_buckets = [
        row
        for row in weight_rows[1:]
        if row[1] == pytest.approx(math.log(len(labels) + 1))
    ]
    assert unused_buckets and all(row[2:] == (0, 0, 0) for row in unused_buckets)

    logits = {review_id: np.array(weight_rows[0][2:]) for review_id in labels}
    for review_id, bucket, count, tf_idf in to_sorted_tuples(
        features.tf_idf_features(spark, data_dir)
    ):
        _, idf, *class_weights = weight_rows[bucket + 1]
        assert math.isclose(tf_idf, count * idf, abs_tol=1e-12)
        if review_id in logits:
            logits[review_id] += tf_idf * np.array(class_weights)
    assert (
        np.mean(
            [logits[review_id].argmax() == label for review_id, label in labels.items()]
        )
        > 0.95
    )


def test_saved_model_reproduces_predictions(spark, awkward_dir):
    rows = records(training.score_with_saved_model(spark, awkward_dir))
    assert len(rows) == len(awkward.TABLES["reviews"])
    assert {row["usable"] for row in rows} == {True, False}
    for row in rows:
        assert row["same_as_trained"] and row["predicted_sentiment"] in CLASS_NAMES
        assert 1 / 3 <= row["confidence"] <= 1


def test_model_store_ignores_incomplete_versions_on_load(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    (tmp_path / "version=1" / "metadata").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        store.load()

    assert store.save(model) == 2
    (tmp_path / "version=3" / "metadata").mkdir(parents=True)
    version, loaded = store.load()
    assert version == 2 and store.load()[1] is loaded
    assert loaded.stages[4].coefficientMatrix == model.stages[4].coefficientMatrix


def test_serves_externally_trained_pipeline(spark, tmp_path):
    reviews = make_reviews_df(spark, [("1", "Stale!"), ("3", "Okay"), ("5", "Tasty.")])
    stages = [
        Tokenizer(inputCol="clean_text", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="bag"),
        LogisticRegression(featuresCol="bag", maxIter=2),
    ]
    ModelStore(spark, str(tmp_path)).save(
        Pipeline(stages=stages).fit(build_corpus(reviews))
    )
    scored_df = score_reviews(reviews, str(tmp_path)).select(
        "score", "predicted_sentiment"
    )
    assert to_sorted_tuples(scored_df) == [
        ("1", "negatif"),
        ("3", "neutre"),
        ("5", "positif"),
    ]


def test_product_sentiment_aggregates_model_predictions(spark, awkward_dir):
    reviews = open_table(spark, awkward_dir, "reviews")
    label_by_rating = {"1": 0, "2": 0, "3": 1, "4": 2, "5": 2}
    expected = defaultdict(Counter)
    for row in records(score_text(train_on_reviews(reviews), reviews, "review_text")):
        label = label_by_rating.get(row["score"])
        expected[row["product_id"]].update(
            {
                "n_reviews": 1,
                "n_rated": int(label is not None),
                "n_low_stars": int(label == 0),
                "n_agree": int(label == row["prediction"]),
                CLASS_NAMES[int(row["prediction"])]: 1,
            }
        )
    del expected[None]
    products = records(training.predicted_product_sentiment(spark, awkward_dir))
    assert {row.pop("product_id"): Counter(row) for row in products} == expected
