"""Evaluation metrics for stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.functions.labels import class_probabilities
from starsift.model import calibration
from starsift.operators import evaluation
from starsift.operators.corpus import VALIDATION, in_split
from starsift.sources.tables import open_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "scored_reviews")


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, the majority-class baseline and log loss for each split."""
    return evaluation.compute_split_accuracy(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the stored test predictions."""
    return evaluation.confusion_matrix(open_table(spark, data_dir, "test_predictions"))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each class in each split."""
    return evaluation.compute_class_metrics(_scored(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest AUC for each class."""
    return evaluation.compute_class_auc(_scored(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration bins and the effect of applying a confidence threshold."""
    return evaluation.compute_calibration_bins(_scored(spark, data_dir))


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply temperature scaling to review probabilities, with one temperature fitted on the validation split."""
    calibration_df = calibration.filter_calibration_rows(_scored(spark, data_dir))
    temperature = calibration.fit_temperature(
        calibration_df.where(in_split(VALIDATION))
    )
    scaled_probs = calibration.apply_temperature(col("probability"), temperature)
    return calibration_df.select(
        "review_id",
        "split",
        lit(temperature).alias("temperature"),
        *class_probabilities(scaled_probs)
    )


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most confidently misclassified held-out reviews."""
    return evaluation.find_confident_errors(_scored(spark, data_dir))


def accuracy_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out accuracy by text length and by review year."""
    return evaluation.compute_accuracy_by_slice(_scored(spark, data_dir))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for held-out accuracy and macro F1."""
    return evaluation.bootstrap_metric_intervals(_scored(spark, data_dir))
