"""Plans for the live page, the evaluation page and their individual panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.jobs import pages
from starsift.operators import reports
from starsift.operators.corpus import get_usable_reviews
from starsift.sources.tables import open_table, table_path


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from raw reviews to streaming predictions, to locate dropped rows."""
    table_names = ("reviews", "test_set", "test_predictions", "streaming_predictions")
    tables = {name: open_table(spark, data_dir, name) for name in table_names}
    return reports.count_table_rows(
        {**tables, "corpus": get_usable_reviews(tables["reviews"])}
    )


def live_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live page: class counts, a series of the latest 100 predictions and a feed of the latest 10."""
    return pages.build_live_page(spark, table_path(data_dir, "streaming_predictions"))


def sentiment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored streaming predictions, in total and per class."""
    return reports.count_sentiments(
        open_table(spark, data_dir, "streaming_predictions")
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 streaming predictions with the highest sequence numbers."""
    return reports.latest_predictions(
        open_table(spark, data_dir, "streaming_predictions")
    )


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class indexes of the latest 100 predictions, oldest first."""
    return reports.build_sentiment_series(
        open_table(spark, data_dir, "streaming_predictions")
    )


def recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10 predictions, formatted for display."""
    return reports.build_recent_feed(
        open_table(spark, data_dir, "streaming_predictions")
    )


def offline_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evaluation page: model metrics, class distribution, accuracy and top products."""
    return pages.build_evaluation_page(spark, data_dir)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the stored test predictions."""
    return reports.sentiment_distribution(
        open_table(spark, data_dir, "test_predictions")
    )


def sample_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the stored test predictions."""
    return reports.compute_stored_accuracy(
        open_table(spark, data_dir, "test_predictions")
    )


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, per-class and correct test predictions for each product."""
    return reports.count_by_product(open_table(spark, data_dir, "test_predictions"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 products with the most test predictions."""
    return reports.top_products(open_table(spark, data_dir, "test_predictions"))


def filter_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the negative and the correct test predictions, tagged by a ``selection`` column."""
    predictions_df = open_table(spark, data_dir, "test_predictions")
    columns = ["seq_no", "short_text", "predicted_label", "product_id"]

    def filter_and_tag(
        selection_name: str, filter_column: str, value: object
    ) -> DataFrame:
        filtered_df = reports.filter_predictions(
            predictions_df, filter_column, value, columns
        )
        return filtered_df.select(lit(selection_name).alias("selection"), "*")

    return filter_and_tag("negatif", "predicted_label", "negatif").union(
        filter_and_tag("correct", "correct", True)
    )
