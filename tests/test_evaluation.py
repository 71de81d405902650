import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from starsift.functions.labels import CLASS_NAMES
from starsift.operators import evaluation
from starsift.plans import evaluation as plans
from starsift.session import settings
from starsift.sources.tables import open_table
from tests.helpers import make_df, records, to_sorted_tuples

SCORED_SCHEMA = (
    "split string, label double, prediction double, probability array<double>"
)


def test_accuracy_matches_mllib(spark, data_dir):
    test_df = open_table(spark, data_dir, "scored_reviews").where("split = 'test'")
    expected = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        test_df
    )
    assert evaluation.compute_split_accuracy(test_df).first().accuracy == pytest.approx(
        expected
    )


def test_auc_matches_pairwise_reference_across_partitions_and_ties(spark):
    rng = random.Random(2)

    def sample_scores_with_ties() -> list[float]:
        return [rng.choice([1.0, 0.5, rng.random()]) for _ in CLASS_NAMES]

    rows = [
        (rng.choice("ab"), float(rng.randrange(3)), 0.0, sample_scores_with_ties())
        for _ in range(900)
    ]
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.enabled": "false"},
    ):
        auc_rows = to_sorted_tuples(
            evaluation.compute_class_auc(make_df(spark, rows, SCORED_SCHEMA))
        )
    assert len(auc_rows) == 6
    for split, sentiment, n_class, n_other, auc in auc_rows:
        class_index = CLASS_NAMES.index(sentiment)
        positives = [
            p[class_index]
            for s, label, _, p in rows
            if s == split and label == class_index
        ]
        negatives = [
            p[class_index]
            for s, label, _, p in rows
            if s == split and label != class_index
        ]
        u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        assert (n_class, n_other, auc) == (
            len(positives),
            len(negatives),
            pytest.approx(u_statistic / n_class / n_other),
        )


def _reference_metrics(labels: np.ndarray, predictions: np.ndarray) -> dict[str, float]:
    f1_scores = []
    for index in range(3):
        denominator = np.sum(labels == index) + np.sum(predictions == index)
        f1_scores.append(
            2 * np.sum((labels == index) & (predictions == index)) / denominator
            if denominator
            else 0
        )
    return {"accuracy": np.mean(labels == predictions), "macro_f1": np.mean(f1_scores)}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_confidence_intervals_match_row_level_bootstrap(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    scored = records(open_table(spark, input_dir, "scored_reviews"))
    intervals = to_sorted_tuples(plans.metric_intervals(spark, input_dir))
    assert intervals == to_sorted_tuples(plans.metric_intervals(spark, input_dir))
    assert len(intervals) == 4
    for split, metric, n_reviews, estimate, lower, upper in intervals:
        pairs = [
            (row["label"], row["prediction"]) for row in scored if row["split"] == split
        ]
        pairs = np.array([pair for pair in pairs if set(pair) <= {0, 1, 2}])
        resamples = np.random.default_rng(0).integers(
            len(pairs), size=(3000, len(pairs))
        )
        bounds = np.quantile(
            [_reference_metrics(*pairs[indices].T)[metric] for indices in resamples],
            [0.025, 0.975],
        )
        assert (n_reviews, estimate) == (
            len(pairs),
            pytest.approx(_reference_metrics(*pairs.T)[metric]),
        )
        assert [lower, upper] == pytest.approx(
            bounds, abs=0.05 * (bounds[1] - bounds[0]) + 1 / n_reviews
        )


def test_confidence_intervals_are_empty_without_held_out_rows(spark, empty_dir):
    assert plans.metric_intervals(spark, empty_dir).count() == 0
