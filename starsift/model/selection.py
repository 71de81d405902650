"""Model selection and validation: grid search, cross-validation and backtesting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, get, lit, stddev, try_divide

from starsift.frames import create_local_df
from starsift.functions.draws import DEFAULT_SEED, uniform_draw
from starsift.functions.labels import CLASS_INDEXES
from starsift.functions.times import review_year
from starsift.model.classifier import (
    DEFAULT_SETTINGS,
    ModelSettings,
    ModelStages,
    counted_corpus,
    fit_from_term_counts,
    fit_model,
    score,
    score_term_counts,
)
from starsift.operators.corpus import TEST, TRAIN, VALIDATION, in_split
from starsift.operators.evaluation import (
    accuracy_counts,
    count_held_out_by_class,
    majority_share,
)
from starsift.session import checkpoint_dataframe, run_concurrently

# Each concurrent fit keeps its own copy of the training vectors on the executors.
MAX_PARALLEL_FITS = 3


def _compute_accuracy(scored_df: DataFrame) -> float | None:
    return scored_df.agg(*accuracy_counts()).first().accuracy


def compute_loss_curve(corpus: DataFrame, iterations: int = 30) -> DataFrame:
    """Return the mean training loss before the first iteration and after each iteration."""
    stages = ModelStages(
        *fit_model(corpus, ModelSettings(iterations=iterations)).stages
    )
    n_reviews = stages.idf.numDocs
    losses = stages.regression.summary.objectiveHistory
    rows = [(iteration, n_reviews, loss) for iteration, loss in enumerate(losses)]
    return create_local_df(
        corpus.sparkSession, rows, "iteration_no int, n_reviews bigint, loss double"
    )


@dataclass(frozen=True)
class _Candidate:
    settings: ModelSettings
    model: PipelineModel
    val_accuracy: float | None

    def merit(self) -> tuple[float, int, float]:
        return (
            self.val_accuracy or 0.0,
            -self.settings.buckets,
            self.settings.regularisation,
        )


def tune_hyperparameters(
    split_corpus: DataFrame,
    buckets: Sequence[int] = (10_000, 100_000),
    strengths: Sequence[float] = (0.0, 0.01, 0.1),
) -> tuple[PipelineModel, DataFrame]:
    """Run a grid search over bucket counts and L2 strengths; return the best model and all results.

    Models are ranked by validation accuracy, with ties broken in favour of the simpler model. Only
    the best model is evaluated on the test split.
    """
    spark = split_corpus.sparkSession
    train_val_df = split_corpus.where(in_split(TRAIN, VALIDATION))
    candidates: list[_Candidate] = []
    for n_buckets in buckets:
        grid = [
            ModelSettings(buckets=n_buckets, regularisation=float(strength))
            for strength in strengths
        ]
        with counted_corpus(train_val_df, grid[0], "split") as term_counts_df:

            def fit_candidate(settings: ModelSettings) -> _Candidate:
                model = fit_from_term_counts(
                    term_counts_df.where(in_split(TRAIN)), settings
                )
                accuracy = _compute_accuracy(
                    score_term_counts(model, term_counts_df.where(in_split(VALIDATION)))
                )
                return _Candidate(settings, model, accuracy)

            candidates += run_concurrently(
                spark, fit_candidate, grid, MAX_PARALLEL_FITS
            )

    best = max(candidates, key=_Candidate.merit)
    test_accuracy = _compute_accuracy(
        score(best.model, split_corpus.where(in_split(TEST)))
    )
    sizes = split_corpus.agg(F.count("*"), count_if(in_split(VALIDATION))).first()
    rows = [
        (
            candidate.settings.buckets,
            candidate.settings.regularisation,
            *sizes,
            candidate.val_accuracy,
        )
        + ((True, test_accuracy) if candidate is best else (False, None))
        for candidate in candidates
    ]
    schema = (
        "n_buckets int, reg_strength double, corpus_size bigint, val_size bigint, "
        "val_accuracy double, chosen boolean, test_accuracy double"
    )
    return best.model, create_local_df(spark, rows, schema)


def compare_models(
    first: PipelineModel, second: PipelineModel, corpus: DataFrame
) -> tuple[int, list[int], list[int]]:
    """Return the row count, each model's correct count, and the number of rows only that model gets right."""
    results_df = corpus.select("clean_text", "label")
    for name, model in {"first": first, "second": second}.items():
        results_df = score(model, results_df).select(
            *results_df.columns, (col("label") == col("prediction")).alias(name)
        )
    n_rows, *correct_counts, n_both_correct = results_df.agg(
        F.count("*"),
        count_if("first"),
        count_if("second"),
        count_if(col("first") & col("second")),
    ).first()
    return n_rows, correct_counts, [count - n_both_correct for count in correct_counts]


def cross_validate(
    corpus: DataFrame,
    folds: int = 5,
    settings: ModelSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run k-fold cross-validation and return each review's ``fold_no`` and out-of-fold ``prediction``."""
    fold = (uniform_draw(col("review_id"), "fold", seed) * folds).cast("int") + 1
    with counted_corpus(
        corpus, settings, "review_id", fold.alias("fold_no")
    ) as term_counts_df:

        def predict_fold(fold_no: int) -> DataFrame:
            model = fit_from_term_counts(
                term_counts_df.where(col("fold_no") != fold_no), settings
            )
            scored_df = score_term_counts(
                model, term_counts_df.where(col("fold_no") == fold_no)
            )
            return scored_df.select("review_id", "label", "fold_no", "prediction")

        fold_dfs = run_concurrently(
            corpus.sparkSession, predict_fold, range(1, folds + 1), MAX_PARALLEL_FITS
        )
        return checkpoint_dataframe(reduce(DataFrame.union, fold_dfs))


def fold_accuracy(cv_predictions: DataFrame) -> DataFrame:
    """Return each fold's accuracy, with the mean and standard deviation across folds."""
    all_folds = Window.partitionBy()
    return (
        cv_predictions.groupBy("fold_no")
        .agg(*accuracy_counts())
        .withColumns(
            {
                "mean_accuracy": avg("accuracy").over(all_folds),
                "accuracy_spread": stddev("accuracy").over(all_folds),
            }
        )
    )


def _balanced_weight(train_df: DataFrame) -> Column:
    class_counts = train_df.agg(
        *(count_if(col("label") == index) for index in CLASS_INDEXES)
    ).first()
    return 1.0 / get(
        lit([float(count) for count in class_counts]), col("label").cast("int")
    )


def compare_class_weights(
    split_corpus: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare per-class test recall of the unweighted (``plain``) and class-weighted (``balanced``) models."""
    with counted_corpus(split_corpus.where(in_split(TRAIN)), settings) as train_df:
        weights = {"plain": None, "balanced": _balanced_weight(train_df)}
        models = run_concurrently(
            train_df.sparkSession,
            lambda w: fit_from_term_counts(train_df, settings, w),
            weights.values(),
            MAX_PARALLEL_FITS,
        )
    test_df = split_corpus.where(in_split(TEST))
    variant_dfs = [
        count_held_out_by_class(score(model, test_df), split_corpus).select(
            lit(name).alias("variant"), "*"
        )
        for name, model in zip(weights, models)
    ]
    return reduce(DataFrame.union, variant_dfs).withColumn(
        "recall", try_divide("n_correct", "n_test")
    )


def backtest(
    corpus: DataFrame, years: int = 3, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each of the most recent years, return the accuracy of a model trained only on earlier years."""
    year = col("year")
    dated_df = corpus.withColumn("year", review_year(col("review_time"))).where(
        year.isNotNull()
    )
    yearly_stats = sorted(
        dated_df.groupBy("year")
        .agg(F.count("*").alias("n"), majority_share())
        .collect()
    )

    with counted_corpus(dated_df, settings, "year") as term_counts_df:

        def evaluate_year(test_stats) -> tuple:
            train_size = sum(
                stats.n for stats in yearly_stats if stats.year < test_stats.year
            )
            accuracy = None
            if train_size:
                model = fit_from_term_counts(
                    term_counts_df.where(year < test_stats.year), settings
                )
                accuracy = _compute_accuracy(
                    score_term_counts(
                        model, term_counts_df.where(year == test_stats.year)
                    )
                )
            return (
                test_stats.year,
                train_size,
                test_stats.n,
                test_stats.majority_share,
                accuracy,
            )

        rows = run_concurrently(
            corpus.sparkSession, evaluate_year, yearly_stats[-years:], MAX_PARALLEL_FITS
        )
    schema = "test_year int, train_size bigint, test_size bigint, majority_share double, accuracy double"
    return create_local_df(corpus.sparkSession, rows, schema)
