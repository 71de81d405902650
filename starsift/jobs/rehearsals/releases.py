"""Simulate interrupted releases, a successful release and a rollback on a store."""

from contextlib import suppress
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starsift.frames import create_local_df
from starsift.functions.labels import class_name
from starsift.jobs.export import RESULT_TABLES
from starsift.jobs.rehearsals import InjectedFailure
from starsift.jobs.release import release_run, roll_back, load_served_run
from starsift.jobs.train import fit_and_release, build_training_corpus
from starsift.model.classifier import fit_model, score
from starsift.operators.corpus import TRAIN, in_split
from starsift.session import cached

_RELEASE_SNAPSHOT_SCHEMA = (
    "moment string, corpus_size bigint, test_size bigint, test_accuracy double, "
    "n_holdout bigint, n_predictions bigint, n_agreeing bigint"
)


def _inspect_served_run(spark: SparkSession, store: str) -> tuple:
    """Reload the served run and return consistency metrics for its model and three result tables."""
    run = load_served_run(spark, store)
    metrics = run.results.read("model_metrics").first()
    scored = score(run.model, run.results.read("test_set")).select(
        "seq_no", "prediction"
    )
    joined = scored.join(
        run.results.read("test_predictions").select("seq_no", "predicted_label"),
        "seq_no",
        "full",
    )
    is_match = class_name(col("prediction")) == col("predicted_label")
    counts = joined.agg(
        F.count("prediction"), F.count("predicted_label"), count_if(is_match)
    ).first()
    return (
        metrics.train_size + metrics.val_size + metrics.test_size,
        metrics.test_size,
        metrics.test_accuracy,
        *counts,
    )


def _release_with_failure(
    fail_after: int, model: PipelineModel, corpus: DataFrame, store: str
) -> None:
    artifact_counter = count(1)

    def inject_failure(artifact: str) -> None:
        if next(artifact_counter) == fail_after:
            raise InjectedFailure(f"rehearsing a stop after {artifact}")

    with suppress(InjectedFailure):
        release_run(model, corpus, store, on_part=inject_failure)


def simulate_interrupted_release(
    first_reviews: DataFrame, second_reviews: DataFrame, store: str
) -> DataFrame:
    """Release a run, interrupt a second release after each artifact, then complete it and roll it back.

    Returns one row per stage with the stored sizes and accuracy, the holdout and prediction row counts,
    and the number of holdout rows where the served model's prediction matches the stored one.
    """
    spark, snapshots = first_reviews.sparkSession, []

    def record_snapshot(stage: str) -> None:
        snapshots.append((stage, *_inspect_served_run(spark, store)))

    fit_and_release(first_reviews, store)
    record_snapshot("first")
    with cached(build_training_corpus(second_reviews)) as corpus:
        model = fit_model(corpus.where(in_split(TRAIN)))
        for fail_after in range(1, len(RESULT_TABLES) + 2):
            _release_with_failure(fail_after, model, corpus, store)
            record_snapshot(f"stopped_{fail_after}")
        release_run(model, corpus, store)
    record_snapshot("second")
    roll_back(spark, store)
    record_snapshot("rolled_back")
    return create_local_df(spark, snapshots, _RELEASE_SNAPSHOT_SCHEMA)
