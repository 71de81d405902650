"""Build the live and evaluation report pages from stored tables. Missing tables are treated as empty."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.export import get_released_results
from starsift.operators import reports
from starsift.sources.predictions import open_predictions
from starsift.sources.tables import PARQUET, TableFormat
from starsift.streaming.views import Counters, Latest


def _build_page_from_predictions(predictions: DataFrame) -> DataFrame:
    return reports.live_page(
        reports.count_sentiments(predictions), reports.latest_predictions(predictions)
    )


def build_live_page(
    spark: SparkSession, predictions_path: str, table_format: TableFormat = PARQUET
) -> DataFrame:
    """Build the counters, chart and feed panels from the streaming predictions.

    The table's files are listed once, so all panels use the same snapshot even while the stream appends.
    """
    return _build_page_from_predictions(
        open_predictions(spark, predictions_path, table_format).read()
    )


def fetch_live_page(
    spark: SparkSession, predictions_path: str, table_format: TableFormat = PARQUET
) -> DataFrame:
    """Compute the live page eagerly. Safe to run during a compaction, backfill or upsert."""
    return open_predictions(spark, predictions_path, table_format).summarise(
        _build_page_from_predictions
    )


def build_live_page_from_views(
    spark: SparkSession, counters_path: str, latest_path: str
) -> DataFrame:
    """Build the live page from the materialised views, reading about 100 rows regardless of table size."""
    return reports.live_page(
        Counters(spark, counters_path).read(), Latest(spark, latest_path).read()
    )


def build_evaluation_page(
    spark: SparkSession, store: str, table_format: TableFormat = PARQUET
) -> DataFrame:
    """Build the released run's report: model metrics, class distribution, accuracy and most-reviewed products."""
    results = get_released_results(spark, store, table_format)
    return reports.evaluation_page(
        results.read("test_predictions"), results.read("model_metrics")
    )
