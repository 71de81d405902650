"""Build output records for the holdout set, test predictions, model metrics and stream predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, count_if, current_timestamp, lit

from starsift.functions.labels import class_name, is_correct_prediction
from starsift.functions.numbers import int_or_zero, rounded_share
from starsift.functions.text import truncate_text
from starsift.operators.corpus import TEST, VALIDATION, in_split, split_counts
from starsift.operators.ordering import number_rows

MODEL_NAME = "LogisticRegression"

# Maximum length of the display text stored in the two prediction tables.
EVALUATION_TEXT_LENGTH = 100
STREAM_TEXT_LENGTH = 150


def number_test_split(corpus_df: DataFrame) -> DataFrame:
    """Return the full test split with ``seq_no`` assigned in ``review_id`` order."""
    return number_rows(corpus_df.where(in_split(TEST)), [col("review_id")])


def build_holdout_records(numbered_df: DataFrame) -> DataFrame:
    """Build the rows of the ``test_set`` table, which the publisher replays."""
    return numbered_df.select(
        "review_id", "seq_no", "clean_text", "label", "product_id", "review_time"
    )


def build_evaluation_records(numbered_df: DataFrame) -> DataFrame:
    """Build the rows of the ``test_predictions`` table, which the evaluation page reads."""
    label = col("label")
    prediction = col("prediction")
    return numbered_df.select(
        "review_id",
        "seq_no",
        truncate_text(col("clean_text"), EVALUATION_TEXT_LENGTH).alias("short_text"),
        class_name(label).alias("true_label"),
        class_name(prediction).alias("predicted_label"),
        is_correct_prediction(label, prediction).alias("correct"),
        "product_id",
        int_or_zero(col("review_time")).alias("review_ts"),
    )


def build_metrics_record(scored_df: DataFrame) -> DataFrame:
    """Build the single ``model_metrics`` row: accuracy on each full held-out split, and split sizes."""
    is_correct = col("label") == col("prediction")

    def split_accuracy(split: str):
        return rounded_share(
            count_if(in_split(split) & is_correct), count_if(in_split(split))
        )

    return scored_df.agg(
        lit(MODEL_NAME).alias("model"),
        split_accuracy(VALIDATION).alias("val_accuracy"),
        split_accuracy(TEST).alias("test_accuracy"),
        *split_counts(),
    )


def build_stream_records(scored_messages_df: DataFrame) -> DataFrame:
    """Build the rows written by the scoring stream. The text is truncated but not cleaned."""
    prediction = col("prediction")
    return scored_messages_df.select(
        "seq_no",
        truncate_text(col("message_text"), STREAM_TEXT_LENGTH).alias("short_text"),
        "score",
        class_name(prediction).alias("predicted_sentiment"),
        prediction.cast("int").alias("sentiment_value"),
        current_timestamp().alias("stored_at"),
        "message_offset",
        "readable",
        array_max("probability").alias("confidence"),
    )
