"""Model evaluation metrics. The input is a scored corpus unless stated otherwise."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    ln,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from starsift.frames import create_local_df
from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.labels import (
    CLASS_INDEXES,
    CLASS_NAMES,
    UNKNOWN,
    class_name,
    is_valid_class_index,
)
from starsift.functions.rows import explode_to_rows
from starsift.functions.text import truncate_text
from starsift.functions.times import review_year, format_year
from starsift.operators.corpus import TEST, VALIDATION, in_split
from starsift.operators.ordering import top_rows
from starsift.operators.records import EVALUATION_TEXT_LENGTH

MIN_PROBABILITY = 1e-15
_BINS_PER_LOG_ODDS = 256
CONFIDENCE_BINS = 10

# Inclusive upper bound of each text length slice; longer texts fall into "1001+".
LENGTH_SLICES = {0: "0", 100: "1-100", 300: "101-300", 1000: "301-1000"}


def _is_correct() -> Column:
    return col("label") == col("prediction")


def _filter_valid_classes(scored_df: DataFrame) -> DataFrame:
    return scored_df.where(
        is_valid_class_index(col("label")) & is_valid_class_index(col("prediction"))
    )


def _filter_valid_probabilities(scored_df: DataFrame) -> DataFrame:
    valid_df = _filter_valid_classes(scored_df).where(
        size("probability") == len(CLASS_NAMES)
    )
    for index in CLASS_INDEXES:
        valid_df = valid_df.where(get("probability", index).between(0, 1))
    return valid_df


def _true_class_probability() -> Column:
    return get("probability", col("label").cast("int"))


def log_loss(true_probability: Column) -> Column:
    """Return a row's negative log-likelihood, clipped to stay finite when the true class has probability 0."""
    return 0.0 - ln(greatest(true_probability, lit(MIN_PROBABILITY)))


def accuracy_counts() -> list[Column]:
    """Return aggregate expressions for ``n_reviews``, ``n_correct`` and ``accuracy``."""
    n_reviews = count("*")
    n_correct = count_if(_is_correct())
    accuracy = try_divide(n_correct, n_reviews)
    return [
        n_reviews.alias("n_reviews"),
        n_correct.alias("n_correct"),
        accuracy.alias("accuracy"),
    ]


def majority_share() -> Column:
    """Return an aggregate expression for the accuracy of always predicting the majority class."""
    majority_count = greatest(
        *(count_if(col("label") == index) for index in CLASS_INDEXES)
    )
    return try_divide(majority_count, count("*")).alias("majority_share")


def compute_split_accuracy(scored_df: DataFrame) -> DataFrame:
    """Compute the accuracy, majority-class baseline and log loss of each split."""
    mean_loss = avg(log_loss(_true_class_probability())).alias("log_loss")
    return (
        _filter_valid_probabilities(scored_df)
        .groupBy("split")
        .agg(*accuracy_counts(), majority_share(), mean_loss)
    )


def confusion_matrix(test_predictions: DataFrame) -> DataFrame:
    """Count each pair of stored true and predicted labels, including zeros. Invalid labels become ``unknown``."""
    labels = (*CLASS_NAMES, UNKNOWN)

    def normalize_label(column: str) -> Column:
        return when(col(column).isin(*CLASS_NAMES), col(column)).otherwise(UNKNOWN)

    observed_pairs = test_predictions.select(
        normalize_label("true_label").alias("true_label"),
        normalize_label("predicted_label").alias("predicted_label"),
        lit(1).alias("n_reviews"),
    )
    all_pairs = create_local_df(
        observed_pairs.sparkSession,
        product(labels, labels),
        "true_label string, predicted_label string",
    )
    pair_counts = (
        observed_pairs.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("true_label", "predicted_label")
        .agg(count("n_reviews").alias("n_reviews"))
    )
    true_label_total = F.sum("n_reviews").over(Window.partitionBy("true_label"))
    return pair_counts.withColumn(
        "share_of_true", try_divide(col("n_reviews"), true_label_total)
    )


def count_by_class(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_true``, ``n_predicted`` and ``n_correct`` per group and class, including zero counts."""
    label = col("label")
    prediction = col("prediction")
    class_counts = [
        struct(
            lit(name).alias("sentiment"),
            count_if(label == index).alias("n_true"),
            count_if(prediction == index).alias("n_predicted"),
            count_if((label == index) & (prediction == index)).alias("n_correct"),
        )
        for index, name in enumerate(CLASS_NAMES)
    ]
    grouped_df = scored_df.groupBy(*keys).agg(array(*class_counts).alias("tallies"))
    return grouped_df.select(*keys, inline_outer("tallies"))


def compute_class_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per split and class. Undefined metrics are null."""
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    return count_by_class(_filter_valid_classes(scored_df), "split").withColumns(
        {
            "class_precision": try_divide(n_correct, n_predicted),
            "class_recall": try_divide(n_correct, n_true),
            "f1": try_divide(2 * n_correct, n_true + n_predicted),
        }
    )


def count_held_out_by_class(scored_test_df: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return each class's size in the full corpus alongside its counts in the scored test split."""
    class_sizes = corpus.agg(
        array(*(count_if(col("label") == index) for index in CLASS_INDEXES))
    ).scalar()
    class_no = array_position(lit(list(CLASS_NAMES)), col("sentiment")).cast("int") - 1
    return count_by_class(scored_test_df).select(
        "sentiment",
        get(class_sizes, class_no).alias("n_corpus"),
        col("n_true").alias("n_test"),
        "n_predicted",
        "n_correct",
    )


def compute_class_auc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per split and class, with ties counting as half.

    This counts the pairs in which a positive row outranks a negative row (the Mann-Whitney U statistic)
    without materializing them. Rows with equal probabilities are aggregated first, so heavy ties
    collapse to one row. The results are partitioned into ordered bins: pairs within a bin are counted
    directly, and pairs across bins are derived from the bin sizes.
    """
    curve_keys = ("split", "class_no")
    in_class = col("label") == col("class_no")
    n_class = col("n_class")
    n_other = col("n_other")
    probability_counts = (
        _filter_valid_probabilities(scored_df)
        .select("split", "label", posexplode("probability").alias("class_no", "p"))
        .groupBy(*curve_keys, "p")
        .agg(count_if(in_class).alias("n_class"), count_if(~in_class).alias("n_other"))
    )

    def count_negatives_below(window) -> Column:
        return (
            F.sum(n_other).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - n_other
        )

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in ("n_class", "n_other", "wins"))
        )

    # A confident model's probabilities are skewed toward 0 and 1, so the bins have equal width in log odds.
    p = col("p")
    log_odds = ln(greatest(p, lit(1e-300))) - ln(greatest(1 - p, lit(1e-300)))
    binned_df = probability_counts.withColumn(
        "range_no", floor(least(log_odds, lit(700.0)) * _BINS_PER_LOG_ODDS)
    )
    bin_window = Window.partitionBy("range_no", *curve_keys).orderBy("p")
    within_bin_wins = n_class * (count_negatives_below(bin_window) + n_other / 2)
    bin_totals = sum_counts(
        binned_df.withColumn("wins", within_bin_wins), "range_no", *curve_keys
    )

    curve_window = Window.partitionBy(*curve_keys).orderBy("range_no")
    total_wins = col("wins") + n_class.cast("double") * count_negatives_below(
        curve_window
    )
    return sum_counts(bin_totals.withColumn("wins", total_wins), *curve_keys).select(
        "split",
        class_name(col("class_no")).alias("sentiment"),
        "n_class",
        "n_other",
        try_divide(col("wins"), n_class.cast("double") * n_other).alias("auc"),
    )


def compute_calibration_bins(scored_df: DataFrame) -> DataFrame:
    """Compute accuracy per confidence bin, plus cumulative coverage and accuracy at or above each bin."""
    confidence = array_max("probability")
    bin_index = least(floor(confidence * CONFIDENCE_BINS), lit(CONFIDENCE_BINS - 1))
    bins_df = (
        _filter_valid_probabilities(scored_df)
        .groupBy("split", bin_index.cast("int").alias("band_no"))
        .agg(*accuracy_counts(), avg(confidence).alias("mean_confidence"))
    )
    split_window = Window.partitionBy("split")
    cumulative_window = split_window.orderBy(desc("band_no"))
    cumulative_count = F.sum("n_reviews").over(cumulative_window)
    return bins_df.select(
        "split",
        "band_no",
        "n_reviews",
        "mean_confidence",
        "accuracy",
        (cumulative_count / F.sum("n_reviews").over(split_window)).alias(
            "coverage_from_here"
        ),
        (F.sum("n_correct").over(cumulative_window) / cumulative_count).alias(
            "accuracy_from_here"
        ),
    )


def find_confident_errors(scored_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the misclassified held-out reviews with the lowest true-class probability."""
    misclassified_df = (
        _filter_valid_probabilities(scored_df)
        .where(in_split(VALIDATION, TEST) & ~_is_correct())
        .select(
            "review_id",
            class_name(col("label")).alias("true_label"),
            class_name(col("prediction")).alias("predicted_label"),
            _true_class_probability().alias("true_probability"),
            truncate_text(col("clean_text"), EVALUATION_TEXT_LENGTH).alias(
                "short_text"
            ),
        )
    )
    return top_rows(
        misclassified_df, [asc("true_probability"), asc("review_id")], limit, "rank_no"
    )


def compute_accuracy_by_slice(scored_df: DataFrame) -> DataFrame:
    """Compute held-out accuracy overall, by text length and by review year in a single scan."""
    length_cases = [
        when(col("length") <= max_length, name)
        for max_length, name in LENGTH_SLICES.items()
    ]
    length_slice = coalesce(*length_cases, lit(f"{max(LENGTH_SLICES) + 1}+"))
    counts_df = (
        scored_df.where(in_split(VALIDATION, TEST))
        .withColumn("length", length("clean_text"))
        .groupBy(
            length_slice.alias("length"), review_year(col("review_time")).alias("year")
        )
        .agg(*accuracy_counts())
    )
    slices = {"all": "all", "length": col("length"), "year": format_year(col("year"))}
    sliced_df = counts_df.select(
        explode_to_rows(
            {"dimension": dimension, "slice_name": name}
            for dimension, name in slices.items()
        ),
        "n_reviews",
        "n_correct",
    )
    return (
        sliced_df.groupBy("dimension", "slice_name")
        .agg(
            F.sum("n_reviews").alias("n_reviews"), F.sum("n_correct").alias("n_correct")
        )
        .withColumn("accuracy", col("n_correct") / col("n_reviews"))
    )


def _metrics_from_confusion_matrices(matrices: np.ndarray) -> dict[str, np.ndarray]:
    """Compute accuracy and macro F1 from the confusion matrices in the last two axes."""
    true_positives = np.diagonal(matrices, axis1=-2, axis2=-1)
    true_plus_predicted = matrices.sum(axis=-1) + matrices.sum(axis=-2)
    return {
        "accuracy": true_positives.sum(axis=-1) / matrices.sum(axis=(-2, -1)),
        "macro_f1": (2 * true_positives / np.maximum(true_plus_predicted, 1)).mean(
            axis=-1
        ),
    }


def bootstrap_metric_intervals(
    scored_df: DataFrame,
    confidence_level: float = 0.95,
    resamples: int = 20_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute bootstrap confidence intervals for the accuracy and macro F1 of each held-out split.

    Both metrics depend only on the confusion matrix, and resampling the rows is equivalent to a
    multinomial draw from its nine cells. Spark therefore scans the data once for any number of resamples.
    """
    held_out_df = _filter_valid_classes(scored_df).where(in_split(VALIDATION, TEST))
    matrices: dict[str, np.ndarray] = {}
    for split, label, prediction, n in (
        held_out_df.groupBy("split", "label", "prediction").count().collect()
    ):
        matrix = matrices.setdefault(
            split, np.zeros((len(CLASS_NAMES),) * 2, dtype=np.int64)
        )
        matrix[int(label), int(prediction)] = n

    rows = []
    for split, matrix in sorted(matrices.items()):
        n_reviews = int(matrix.sum())
        draws = np.random.default_rng(seed).multinomial(
            n_reviews, matrix.ravel() / n_reviews, resamples
        )
        resampled_metrics = _metrics_from_confusion_matrices(
            draws.reshape(resamples, *matrix.shape)
        )
        for metric, estimate in _metrics_from_confusion_matrices(matrix).items():
            bounds = np.quantile(
                resampled_metrics[metric],
                [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
            )
            rows.append((split, metric, n_reviews, float(estimate), *bounds.tolist()))
    return create_local_df(
        scored_df.sparkSession,
        rows,
        "split string, metric string, n_reviews bigint, estimate double, "
        "lower_end double, upper_end double",
    )
