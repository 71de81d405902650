"""Plans that refresh the live views by streaming a stored table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.rehearsals.streams import simulate_feed_outage
from starsift.jobs.score import start_feed
from starsift.operators.messages import decode_feed
from starsift.session import scratch_folder
from starsift.sources.tables import open_stream, open_table
from starsift.sources.topics import FolderTopic
from starsift.streaming import views
from starsift.streaming.runner import AVAILABLE_NOW


def _refresh_and_read_view(
    view_type: type[views.View], stream_df: DataFrame, **options
) -> DataFrame:
    spark = stream_df.sparkSession
    view = view_type(
        spark, scratch_folder(spark, view_type.__name__.lower()), **options
    )
    view.start(stream_df, AVAILABLE_NOW).awaitTermination()
    return view.read()


def _open_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_stream(spark, data_dir, "streaming_predictions")


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and per-class prediction counts for the live page."""
    return _refresh_and_read_view(
        views.Counters, _open_predictions_stream(spark, data_dir)
    )


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 predictions with the highest sequence numbers."""
    return _refresh_and_read_view(
        views.Latest, _open_predictions_stream(spark, data_dir)
    )


def stream_windowed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and running accuracy per one-minute tumbling window."""
    return _refresh_and_read_view(
        views.MinuteCounts, _open_predictions_stream(spark, data_dir)
    )


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-minute sliding windows in which at least 30% of predictions are negative."""
    return _refresh_and_read_view(
        views.NegativeAlerts, _open_predictions_stream(spark, data_dir)
    )


def stream_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per product and class."""
    holdout_df = open_table(spark, data_dir, "test_set")
    return _refresh_and_read_view(
        views.ProductSentiment,
        _open_predictions_stream(spark, data_dir),
        holdout=holdout_df,
    )


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert predictions, keeping the latest for each sequence number."""
    return _refresh_and_read_view(
        views.CurrentPredictions, _open_predictions_stream(spark, data_dir)
    )


def stream_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput and invalid messages per 10-minute window, quarantining unparseable messages."""
    return _refresh_and_read_view(
        views.MessageAudit, open_stream(spark, data_dir, "review_messages")
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic messages by sequence number, keeping the first occurrence."""
    return _refresh_and_read_view(
        views.FirstMessages, open_stream(spark, data_dir, "review_messages")
    )


def stream_prediction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the predictions, publish them to the feed topic as JSON and return the decoded messages."""
    output_dir = scratch_folder(spark, "feed")
    feed_topic = FolderTopic(spark, f"{output_dir}/feed")
    start_feed(
        _open_predictions_stream(spark, data_dir),
        f"{output_dir}/table",
        feed_topic,
        AVAILABLE_NOW,
    ).awaitTermination()
    return decode_feed(feed_topic.read())


def stream_feed_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a feed outage and recovery while table writes continue; count each row's copies in both sinks."""
    return simulate_feed_outage(
        open_table(spark, data_dir, "streaming_predictions"),
        scratch_folder(spark, "outage"),
    )
