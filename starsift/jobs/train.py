"""Train a model on raw reviews and release it with its result tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.frames import create_local_df, repartition_if_needed
from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.text import Cleaner, resolve_cleaner
from starsift.jobs import ingest
from starsift.jobs.export import get_released_results
from starsift.jobs.release import release_run, load_served_run
from starsift.model import selection
from starsift.model.classifier import (
    DEFAULT_SETTINGS,
    ModelSettings,
    ModelStages,
    fit_model,
)
from starsift.operators.corpus import (
    TRAIN,
    VALIDATION,
    build_corpus,
    drop_incomplete_reviews,
    in_split,
    with_split,
)
from starsift.sources.batches import BatchLog
from starsift.sources.folders import temporary_folder
from starsift.sources.models import ModelStore
from starsift.sources.review_csv import scan_review_csv, filter_valid_records
from starsift.sources.tables import PARQUET, TableFormat, replace_table

PROMOTIONS_SCHEMA = (
    "model_role string, corpus_size bigint, train_size bigint, n_judged bigint, n_correct bigint, "
    "n_only_correct bigint, serving boolean"
)

_TRAINING_FIELDS = ("review_id", "product_id", "score", "review_time", "review_text")


def build_training_corpus(
    reviews: DataFrame, seed: int = DEFAULT_SEED, cleaner: Cleaner | None = None
) -> DataFrame:
    """Build the corpus used to train and evaluate a released model, with a ``split`` column."""
    return with_split(
        build_corpus(drop_incomplete_reviews(reviews), resolve_cleaner(cleaner)), seed
    )


def fit_and_release(
    reviews: DataFrame,
    store: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
) -> PipelineModel:
    """Fit the model on the training split, release it with its three result tables, and return it.

    The reviews are scanned once per split, and each text is cleaned once; use ``staged_reviews`` if
    scanning is expensive. The model is saved with the name of its ``cleaner`` and can only be served
    with the same cleaner.
    """
    corpus = build_training_corpus(reviews, seed, cleaner)
    model = fit_model(corpus.where(in_split(TRAIN)), settings)
    release_run(model, corpus, store, cleaner, table_format)
    return model


def _corpus_size() -> Column:
    return col("train_size") + col("val_size") + col("test_size")


def train(
    reviews: DataFrame, store: str, table_format: TableFormat = PARQUET, **options
) -> DataFrame:
    """Run ``fit_and_release`` and return the stored metrics row with ``corpus_size`` and ``exported_rows``."""
    fit_and_release(reviews, store, table_format=table_format, **options)
    results = get_released_results(reviews.sparkSession, store, table_format)
    return results.read("model_metrics").withColumns(
        {
            "corpus_size": _corpus_size(),
            "exported_rows": results.read("test_set").agg(count("*")).scalar(),
        }
    )


@contextmanager
def staged_reviews(
    spark: SparkSession,
    csv_path: str,
    quarantine_path: str | None,
    multi_line: bool = True,
) -> Iterator[DataFrame]:
    """Parse the CSV once and yield the training columns from a staging table that is deleted on exit."""
    raw_df = scan_review_csv(spark, csv_path, multi_line).select(
        *_TRAINING_FIELDS, "file_name", "malformed"
    )
    with temporary_folder(spark, "reviews") as folder:
        yield repartition_if_needed(
            filter_valid_records(replace_table(raw_df, folder.path), quarantine_path),
            "review_id",
        )


def train_from_csv(
    spark: SparkSession, csv_path: str, store: str, multi_line: bool = True, **options
) -> DataFrame:
    """Run ``train`` on review CSV files with a header. Malformed records go to ``quarantine`` in the store."""
    with staged_reviews(spark, csv_path, f"{store}/quarantine", multi_line) as reviews:
        return train(reviews, store, **options)


def tune(
    reviews: DataFrame,
    model_path: str,
    seed: int = DEFAULT_SEED,
    cleaner: Cleaner | None = None,
    **param_grid,
) -> DataFrame:
    """Tune the hash bucket count and regularisation, save the best model as current, and return all results."""
    best_model, results = selection.tune_hyperparameters(
        with_split(build_corpus(reviews, resolve_cleaner(cleaner)), seed), **param_grid
    )
    ModelStore(reviews.sparkSession, model_path, cleaner).save(best_model)
    return results


def open_promotions_table(
    spark: SparkSession, store: str, table_format: TableFormat = PARQUET
) -> BatchLog:
    """Open the promotion history, which has one batch per ``retrain_and_promote`` comparison."""
    return BatchLog(spark, f"{store}/promotions", PROMOTIONS_SCHEMA, table_format)


def retrain_and_promote(
    review_table_path: str,
    delivery: DataFrame,
    store: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
) -> DataFrame:
    """Merge a delivery, train a candidate model, and release it only if it outperforms the served model.

    Both models are evaluated on the validation split. Split assignment is deterministic per review, so
    neither model has been trained on that split as long as ``seed`` matches the served model's. The two
    comparison rows (``PROMOTIONS_SCHEMA``) are appended to the promotion history and returned.
    """
    spark = delivery.sparkSession
    incumbent = load_served_run(spark, store, cleaner, table_format)
    incumbent_sizes = incumbent.results.read("model_metrics").select(
        _corpus_size(), "train_size"
    ).first() or (None, None)
    merged = ingest.merge_delivery(
        delivery, review_table_path, f"{store}/delivery_quarantine"
    )
    with temporary_folder(spark, "reviews") as folder:
        reviews = repartition_if_needed(
            replace_table(merged.select(*_TRAINING_FIELDS), folder.path), "review_id"
        )
        corpus = build_training_corpus(reviews, seed, cleaner)
        candidate = fit_model(corpus.where(in_split(TRAIN)), settings)
        validation = corpus.where(in_split(VALIDATION))
        n_evaluated, n_correct, n_only_correct = selection.compare_models(
            incumbent.model, candidate, validation
        )
        promoted = n_correct[1] > n_correct[0]
        candidate_sizes = corpus.count(), ModelStages(*candidate.stages).idf.numDocs
        if promoted:
            release_run(candidate, corpus, store, cleaner, table_format)
    rows = [
        (
            "incumbent",
            *incumbent_sizes,
            n_evaluated,
            n_correct[0],
            n_only_correct[0],
            not promoted,
        ),
        (
            "candidate",
            *candidate_sizes,
            n_evaluated,
            n_correct[1],
            n_only_correct[1],
            promoted,
        ),
    ]
    history = open_promotions_table(spark, store, table_format)
    batch_no = (history.last_batch() or 0) + 1
    comparison = create_local_df(spark, rows, PROMOTIONS_SCHEMA)
    history.append(comparison.coalesce(1), batch_no)
    return comparison
