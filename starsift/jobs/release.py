"""Release a training run, roll it back, and load the currently served run.

A run has four artifacts: the model and the three result tables. They are written to a single store
version, so they are released atomically.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from starsift.functions.text import Cleaner
from starsift.jobs.export import ResultStore, export_results, get_released_results
from starsift.model.classifier import score
from starsift.operators.corpus import TEST, TRAIN, VALIDATION, in_split
from starsift.session import cached
from starsift.sources.models import Model, ModelStore
from starsift.sources.tables import PARQUET, TableFormat


@dataclass(frozen=True)
class ReleasedRun:
    """A model and its result tables, pinned to one version and unaffected by later releases or rollbacks."""

    version: int
    model: Model
    results: ResultStore


def release_run(
    model: PipelineModel,
    corpus: DataFrame,
    store: str,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
    on_part: Callable[[str], None] = lambda artifact: None,
) -> int:
    """Release the model with its results on the already split ``corpus``, and return the new version.

    ``on_part`` is called with each artifact's name after it is written. If the release fails at any
    point, the previous run is still served intact and the release can be retried.
    """
    spark = corpus.sparkSession
    scored = score(model, corpus).drop("probability")
    with ModelStore(spark, store, cleaner).release(model) as (version, folder):
        on_part("model")
        # The export reads the test rows several times, so cache them. Training rows are only counted.
        with cached(scored.where(in_split(TEST))) as test_df:
            held_out_df = test_df.union(scored.where(in_split(VALIDATION)))
            export_df = held_out_df.unionByName(
                corpus.where(in_split(TRAIN)), allowMissingColumns=True
            )
            export_results(
                export_df, ResultStore(spark, folder.path, table_format), on_part
            )
    return version


def roll_back(spark: SparkSession, store: str) -> int:
    """Roll back the latest release, without retraining or copying data, and return the restored version."""
    return ModelStore(spark, store).roll_back()


def load_served_run(
    spark: SparkSession,
    store: str,
    cleaner: Cleaner | None = None,
    table_format: TableFormat = PARQUET,
) -> ReleasedRun:
    """Load the currently served run. The version is resolved once, so the model and tables are consistent."""
    version, model = ModelStore(spark, store, cleaner).load()
    return ReleasedRun(
        version, model, get_released_results(spark, store, table_format, version)
    )
