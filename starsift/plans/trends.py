"""Sentiment trends over time and across products."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import trends
from starsift.sources.tables import open_table


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and star-rating sentiment by month."""
    return trends.compute_monthly_trend(open_table(spark, data_dir, "reviews"))


def most_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by share of negative reviews, among those with at least 10 reviews."""
    return trends.get_most_negative_products(open_table(spark, data_dir, "reviews"))


def product_sentiment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-over-quarter change in each product's share of negative reviews."""
    return trends.compute_quarterly_change(open_table(spark, data_dir, "reviews"))


def sentiment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moving average of live sentiment over the last 100 sequence numbers, for the full history."""
    return trends.compute_moving_average(
        open_table(spark, data_dir, "streaming_predictions")
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance between each hour's predicted class distribution and that of the test predictions."""
    return trends.compute_prediction_drift(
        open_table(spark, data_dir, "streaming_predictions"),
        open_table(spark, data_dir, "test_predictions"),
    )
