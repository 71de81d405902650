import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from starsift import schemas
from starsift.functions.labels import CLASS_NAMES
from starsift.model import selection
from starsift.model.classifier import ModelSettings, fit_model, score
from starsift.operators.corpus import build_corpus, with_split
from starsift.plans import training
from starsift.sources.models import ModelStore
from starsift.sources.tables import open_table
from tests.helpers import make_df, majority_class_share, records, to_sorted_tuples

YEAR_STARTS = {2019: "1546300800", 2020: "1577836800", 2022: "1640995200"}


def _make_corpus(spark, rows):
    """Build a corpus DataFrame from (text, label, time) tuples."""
    return make_df(
        spark,
        [(n, text, label, "P", time) for n, (text, label, time) in enumerate(rows)],
        schemas.CORPUS,
    )


def _make_word(number: int) -> str:
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_loss_decreases_from_class_entropy_to_model_log_loss(spark, data_dir):
    steps, sizes, losses = zip(
        *to_sorted_tuples(training.training_loss_curve(spark, data_dir))
    )
    corpus_df = build_corpus(open_table(spark, data_dir, "reviews"))
    scored_rows = records(score(fit_model(corpus_df), corpus_df))
    class_priors = [
        n / len(scored_rows)
        for n in Counter(row["label"] for row in scored_rows).values()
    ]

    assert steps == tuple(range(31)) and set(sizes) == {len(scored_rows)}
    assert list(losses) == sorted(losses, reverse=True) and losses[-1] >= 0
    assert losses[0] == pytest.approx(
        -sum(prior * math.log(prior) for prior in class_priors), abs=1e-4
    )
    model_log_loss = statistics.fmean(
        -math.log(row["probability"][int(row["label"])]) for row in scored_rows
    )
    assert losses[10] == pytest.approx(model_log_loss, rel=1e-4)


def test_tuning_selects_by_validation_accuracy_and_tests_only_best_model(
    spark, data_dir, tmp_path, monkeypatch
):
    corpus_df = with_split(build_corpus(open_table(spark, data_dir, "reviews")))
    monkeypatch.setattr(training, "scratch_folder", lambda *_: str(tmp_path))
    rows = records(training.tune_classifier(spark, data_dir))
    _, best_model = ModelStore(spark, str(tmp_path)).load()
    assert {(row["n_buckets"], row["reg_strength"]) for row in rows} == {
        (buckets, strength)
        for buckets in (10_000, 100_000)
        for strength in (0, 0.01, 0.1)
    }
    [best_result] = [row for row in rows if row["chosen"]]
    assert best_result["val_accuracy"] == max(row["val_accuracy"] for row in rows)
    assert [row for row in rows if row["test_accuracy"] is not None] == [best_result]

    scored_rows = records(score(best_model, corpus_df))
    for split, metric in {
        "validation": "val_accuracy",
        "test": "test_accuracy",
    }.items():
        is_correct = [
            row["label"] == row["prediction"]
            for row in scored_rows
            if row["split"] == split
        ]
        assert best_result[metric] == pytest.approx(statistics.fmean(is_correct))
    assert best_result["test_accuracy"] > majority_class_share(
        row["label"] for row in scored_rows
    )
    assert best_result["corpus_size"] == len(scored_rows)
    assert best_result["val_size"] == sum(
        row["split"] == "validation" for row in scored_rows
    )


def test_tuning_breaks_ties_by_simplest_model(spark):
    corpus_df = with_split(
        _make_corpus(spark, [("stale", 0.0, "1"), ("tasty", 2.0, "1")] * 100)
    )
    _, results_df = selection.tune_hyperparameters(
        corpus_df, buckets=(64, 32), strengths=(0.1, 0)
    )
    assert to_sorted_tuples(
        results_df.where("chosen").select("n_buckets", "reg_strength", "val_accuracy")
    ) == [(32, 0.1, 1.0)]


def test_cross_validation_beats_majority_baseline_in_every_fold(spark, data_dir):
    predictions_df = training.cross_validate_classifier(spark, data_dir)
    rows = records(predictions_df)
    corpus_df = build_corpus(open_table(spark, data_dir, "reviews"))
    assert to_sorted_tuples(
        predictions_df.select("review_id", "label")
    ) == to_sorted_tuples(corpus_df.select("review_id", "label"))
    accuracies = []
    for fold_no in range(1, 6):
        fold_rows = [row for row in rows if row["fold_no"] == fold_no]
        accuracies.append(
            statistics.fmean(row["label"] == row["prediction"] for row in fold_rows)
        )
        assert 0.17 < len(fold_rows) / len(rows) < 0.23 and accuracies[
            -1
        ] > majority_class_share(row["label"] for row in fold_rows)
    report = [
        row[3:] for row in to_sorted_tuples(selection.fold_accuracy(predictions_df))
    ]
    summary_stats = statistics.fmean(accuracies), statistics.stdev(accuracies)
    assert report == [
        pytest.approx((accuracy, *summary_stats)) for accuracy in accuracies
    ]


def test_cross_validation_has_no_leakage_between_folds(spark):
    # Each review has a unique token, so a model can memorize its training data but cannot generalize.
    corpus_df = _make_corpus(
        spark, [(_make_word(n), float(n % 3), "1") for n in range(150)]
    )
    accuracy = avg((col("label") == col("prediction")).cast("int"))
    assert score(fit_model(corpus_df), corpus_df).agg(accuracy).first()[0] > 0.95
    assert selection.cross_validate(corpus_df, folds=3).agg(accuracy).first()[0] < 0.45


def test_balanced_class_weights_improve_minority_class_recall(spark):
    rows = (
        [("fine", 1.0, "1")] * 10
        + [("fine", 2.0, "1")] * 20
        + [("tasty", 2.0, "1")] * 60
        + [("", 0.0, "1")] * 10
    )
    corpus_df = with_split(_make_corpus(spark, rows * 8))
    results = {
        (row["variant"], row["sentiment"]): row
        for row in records(selection.compare_class_weights(corpus_df))
    }
    assert (
        results["plain", "neutre"]["recall"],
        results["balanced", "neutre"]["recall"],
    ) == (0, 1)
    for variant in ("plain", "balanced"):
        class_metrics = [results[variant, name] for name in CLASS_NAMES]
        assert [row["n_corpus"] for row in class_metrics] == [80, 80, 640]
        assert sum(row["n_predicted"] for row in class_metrics) == sum(
            row["n_test"] for row in class_metrics
        )


def test_macro_recall_exceeds_half_with_and_without_class_weights(spark, data_dir):
    rows = records(training.class_weighted_classifier(spark, data_dir))
    for variant in ("plain", "balanced"):
        assert (
            statistics.fmean(row["recall"] for row in rows if row["variant"] == variant)
            > 0.5
        )


def test_backtest_trains_only_on_prior_years(spark):
    # The two tokens swap labels in 2020, so a model trained only on 2019 misclassifies both.
    rows = (
        [("sick", 0.0, YEAR_STARTS[2019]), ("sweet", 2.0, YEAR_STARTS[2019])] * 5
        + [("sick", 2.0, YEAR_STARTS[2020]), ("sweet", 0.0, YEAR_STARTS[2020])] * 20
        + [("sick", 2.0, YEAR_STARTS[2022])] * 3
        + [("sick", 1.0, YEAR_STARTS[2022]), ("sick", 0.0, "unknown")]
    )
    results_df = selection.backtest(
        _make_corpus(spark, rows), settings=ModelSettings(buckets=64)
    )
    assert to_sorted_tuples(results_df) == [
        (2019, 0, 10, 0.5, None),
        (2020, 10, 40, 0.5, 0.0),
        (2022, 50, 4, 0.75, 0.75),
    ]


def test_backtest_beats_majority_baseline_in_every_year(spark, data_dir):
    yearly_metrics = records(training.temporal_backtest(spark, data_dir))
    assert len(yearly_metrics) == 3 and all(
        row["accuracy"] > row["majority_share"] for row in yearly_metrics
    )
