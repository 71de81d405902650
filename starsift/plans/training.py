"""Plans for classifier training, model selection, inference and explainability."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from starsift.functions.labels import (
    class_name,
    class_probabilities,
    is_valid_class_index,
)
from starsift.functions.text import normalize_text
from starsift.jobs import ingest, train
from starsift.jobs.deploy import deploy
from starsift.jobs.rehearsals.releases import simulate_interrupted_release
from starsift.jobs.score import score_reviews
from starsift.model import complaints, explanation, selection
from starsift.model.classifier import (
    fit_from_term_counts,
    fit_model,
    score,
    score_text,
    train_on_reviews,
)
from starsift.model.weights import score_with_weights
from starsift.operators import features
from starsift.operators.corpus import (
    TEST,
    TRAIN,
    build_corpus,
    in_split,
    is_usable,
    with_clean_text,
    with_split,
)
from starsift.operators.evaluation import count_held_out_by_class
from starsift.operators.trends import compute_product_sentiment
from starsift.session import cached, scratch_folder
from starsift.sources.models import ModelStore
from starsift.sources.review_csv import write_review_csv
from starsift.sources.tables import open_table, open_texts, replace_table

log = logging.getLogger(__name__)


def _load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_corpus(open_texts(spark, data_dir))


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on a CSV export of the reviews and return the stored metrics."""
    work_dir = scratch_folder(spark, "training")
    write_review_csv(open_texts(spark, data_dir), f"{work_dir}/export")
    return train.train_from_csv(spark, f"{work_dir}/export", f"{work_dir}/store")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, ingest the next batch of reviews, retrain, and serve the better-performing model."""
    work_dir = scratch_folder(spark, "retraining")
    reviews = open_texts(spark, data_dir)
    reviews_path = f"{work_dir}/reviews"
    store_path = f"{work_dir}/store"
    ingest.load_reviews(reviews, reviews_path)
    train.fit_and_release(reviews, store_path)
    return train.retrain_and_promote(
        reviews_path, open_texts(spark, data_dir, "review_lines"), store_path
    )


def release_and_roll_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the store serves as the next year's model is released, with four interruptions, and rolled back."""
    reviews, recent_reviews = (
        open_texts(spark, data_dir, name) for name in ("reviews", "recent_reviews")
    )
    return simulate_interrupted_release(
        reviews, recent_reviews, scratch_folder(spark, "store")
    )


def deploy_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end deployment and return each streaming prediction with its offline counterpart."""
    return deploy(
        open_texts(spark, data_dir), scratch_folder(spark, "deployment")
    ).compare()


def held_out_sentiment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from raw reviews and return the predicted class distribution of the test split."""
    corpus = with_split(_load_corpus(spark, data_dir))
    model = fit_model(corpus.where(in_split(TRAIN)))
    return count_held_out_by_class(score(model, corpus.where(in_split(TEST))), corpus)


def score_held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and return class probabilities for every valid review."""
    corpus = with_split(_load_corpus(spark, data_dir))
    scored_df = score(fit_model(corpus.where(in_split(TRAIN))), corpus)
    return scored_df.select(
        "review_id",
        "label",
        "split",
        "prediction",
        *class_probabilities(col("probability")),
    )


def score_from_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's class and class probabilities using only the exported weights and stop words."""
    tables = (
        open_table(spark, data_dir, name) for name in ("model_weights", "stop_words")
    )
    return score_with_weights(
        with_clean_text(open_texts(spark, data_dir)), *tables
    ).select(
        "review_id",
        col("prediction").cast("int").alias("sentiment_value"),
        class_name(col("prediction")).alias("predicted_sentiment"),
        *class_probabilities(col("probability")),
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with a saved and reloaded model, and compare against the original model's predictions."""
    reviews = open_texts(spark, data_dir)
    trained_model = train_on_reviews(reviews)
    model_path = scratch_folder(spark, "model")
    ModelStore(spark, model_path).save(trained_model)

    comparison_df = score_text(
        trained_model, score_reviews(reviews, model_path), "review_text"
    )
    return comparison_df.select(
        "review_id",
        is_usable().alias("usable"),
        "predicted_sentiment",
        "confidence",
        (col("predicted_sentiment") == class_name(col("prediction"))).alias(
            "same_as_trained"
        ),
    )


def predicted_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted sentiment with star-rating sentiment for each product."""
    reviews = open_texts(spark, data_dir)
    product_reviews = reviews.where(col("product_id").isNotNull())
    return compute_product_sentiment(
        score_text(train_on_reviews(reviews), product_reviews, "review_text")
    )


def classifier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the stored corpus's training split, excluding stop words, and return the model weights."""
    train_df = open_texts(spark, data_dir, "scored_reviews").where(
        in_split(TRAIN) & is_valid_class_index(col("label"))
    )
    term_counts = features.count_terms(
        train_df, open_table(spark, data_dir, "stop_words")
    )
    with cached(term_counts.select("label", "term_counts")) as cached_df:
        return explanation.build_weights_table(spark, fit_from_term_counts(cached_df))


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss over 30 iterations, to show how close 10 iterations get to convergence."""
    return selection.compute_loss_curve(_load_corpus(spark, data_dir))


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the hash bucket count and regularisation on the validation split, then test and save the best model."""
    model_path = scratch_folder(spark, "model")
    log.info("the chosen model goes to %s", model_path)
    return train.tune(open_texts(spark, data_dir), model_path)


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation predictions for every valid review; save and log per-fold accuracy."""
    predictions = selection.cross_validate(_load_corpus(spark, data_dir))
    accuracy_df = replace_table(
        selection.fold_accuracy(predictions), scratch_folder(spark, "fold-accuracy")
    )
    for fold in sorted(accuracy_df.collect()):
        log.info("cross-validation: %s", fold.asDict())
    return predictions


def class_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class recall of the unweighted model and a model with balanced class weights."""
    return selection.compare_class_weights(with_split(_load_corpus(spark, data_dir)))


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy for each of the last three years, using a model trained on the preceding years."""
    return selection.backtest(_load_corpus(spark, data_dir))


def strongest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 frequent terms that are most predictive of each class."""
    corpus = _load_corpus(spark, data_dir)
    return explanation.get_top_terms(fit_model(corpus), corpus)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's predicted class and its top five contributing words."""
    reviews = open_texts(spark, data_dir)
    return explanation.explain_predictions(
        train_on_reviews(reviews), with_clean_text(reviews)
    )


def _strip_html_and_normalize(text: Column) -> Column:
    return normalize_text(regexp_replace(text, "<[^<>]*>", " "))


def negative_review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring complaint topics in negative reviews, with each topic's terms and products."""
    return complaints.summarize_complaint_topics(
        build_corpus(open_texts(spark, data_dir), _strip_html_and_normalize)
    )


def emerging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint topics across the original and next year's reviews, where a new product's defect is rare."""
    all_reviews = open_texts(spark, data_dir).union(
        open_texts(spark, data_dir, "recent_reviews")
    )
    return complaints.summarize_complaint_topics(
        build_corpus(all_reviews, _strip_html_and_normalize)
    )
