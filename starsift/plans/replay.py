"""Plans for decoding the review topic and replaying the holdout set through it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.jobs import publish
from starsift.operators import messages, replay
from starsift.session import scratch_folder
from starsift.sources.tables import open_table, open_texts, table_path
from starsift.sources.topics import FolderTopic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into its five fields, integer sequence number and binary stream label."""
    return messages.decode_messages(
        open_texts(spark, data_dir, "review_messages")
    ).select(
        "message_offset",
        "readable",
        "message_id",
        "message_order",
        "score",
        "summary",
        "message_text",
        "seq_no",
        "stream_label",
    )


def replay_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout rows as messages in replay order, without publishing them."""
    return messages.encode_holdout(
        open_table(spark, data_dir, "test_set").orderBy("seq_no")
    )


def publish_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the holdout set to a new topic and read the messages back."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    publish.publish_holdout(spark, data_dir, topic)
    decoded_df = messages.decode_messages(topic.read())
    return decoded_df.select(
        *messages.MESSAGE_COLUMNS.values(), col("payload").cast("string")
    )


def republish_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the holdout rows that have no stored prediction, and return those messages."""
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    publish.republish_missing(
        spark, data_dir, table_path(data_dir, "streaming_predictions"), topic
    )
    return messages.decode_messages(topic.read()).select(
        *messages.MESSAGE_COLUMNS.values()
    )


def replay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replay with the holdout set, flagging missing or duplicate rows and text or class mismatches."""
    return replay.reconcile(
        open_table(spark, data_dir, "test_set"),
        open_table(spark, data_dir, "test_predictions"),
        open_table(spark, data_dir, "streaming_predictions"),
    )


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sequence numbers missing from the streaming predictions."""
    return replay.find_sequence_gaps(
        open_table(spark, data_dir, "streaming_predictions")
    )
