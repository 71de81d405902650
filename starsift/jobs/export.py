"""Read and write the three result tables of a training run."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.frames import create_empty_df
from starsift.operators import records
from starsift.sources.folders import Folder
from starsift.sources.releases import ReleaseManager
from starsift.sources.tables import (
    PARQUET,
    TableFormat,
    read_table,
    replace_table,
    table_path,
)

RESULT_TABLES = {
    "test_set": schemas.EXPORTED_TEST_SET,
    "test_predictions": schemas.EXPORTED_TEST_PREDICTIONS,
    "model_metrics": schemas.MODEL_METRICS,
}


@dataclass(frozen=True)
class ResultStore:
    """A directory of ``RESULT_TABLES``, laid out like a data directory. A released run's tables are under ``run``."""

    spark: SparkSession
    root: str
    table_format: TableFormat = PARQUET
    run: str | None = None

    def path(self, name: str) -> str:
        return table_path(
            self.run if self.run and name in RESULT_TABLES else self.root,
            name,
            self.table_format,
        )

    def read(self, name: str) -> DataFrame:
        """Read a result table, returning an empty DataFrame if it has not been written."""
        return read_table(
            self.spark, self.path(name), RESULT_TABLES[name], True, self.table_format
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        if self.run:
            raise ValueError(f"{self.run} is released, and never changes")
        return replace_table(
            df, self.path(name), RESULT_TABLES[name], self.table_format
        )

    def is_complete(self) -> bool:
        """Check whether the last export completed."""
        return not self.read("model_metrics").isEmpty()


def get_released_results(
    spark: SparkSession,
    store_path: str,
    table_format: TableFormat = PARQUET,
    version: int | None = None,
) -> ResultStore:
    """Return the result tables of the store's current release, or of ``version`` if given.

    If a model was saved without result tables, fall back to the most recent earlier run that has them.
    A plain directory of tables has no releases and is read directly.
    """
    releases = ReleaseManager(spark, store_path)
    versions = releases.standing()
    if version is not None:
        versions = chain([version], (v for v in versions if v < version))
    for folder in map(releases.__getitem__, versions):
        if any(name.startswith("model_metrics.") for name in folder.names()):
            return ResultStore(spark, store_path, table_format, folder.path)
    return ResultStore(spark, store_path, table_format)


def export_results(
    scored_df: DataFrame,
    store: ResultStore,
    on_table: Callable[[str], None] = lambda name: None,
) -> None:
    """Write the result tables of a scored corpus to a plain directory, calling ``on_table`` after each.

    Both row-level tables share the same sequence numbers. The metrics row is cleared first and written
    last, so it acts as a commit marker for a consistent set of tables. A failed export is safe to rerun.
    Use ``release_run`` if readers must always see a complete run.
    """
    numbered_df = records.number_test_split(scored_df.drop("probability"))
    if Folder(store.spark, store.path("model_metrics")).exists():
        store.replace(
            "model_metrics", create_empty_df(store.spark, schemas.MODEL_METRICS)
        )
    tables = {
        "test_set": records.build_holdout_records(numbered_df),
        "test_predictions": records.build_evaluation_records(numbered_df),
        "model_metrics": records.build_metrics_record(scored_df),
    }
    for name, df in tables.items():
        store.replace(name, df)
        on_table(name)
