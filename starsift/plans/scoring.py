"""Streaming scoring and predictions table plans, run on the archived topic with a trained or exported model."""

import re
import sys
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count

from starsift import schemas
from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.text import resolve_cleaner
from starsift.jobs.rehearsals.arrivals import split_by_offset
from starsift.jobs.rehearsals.streams import (
    simulate_model_swap,
    simulate_restart,
    simulate_topic_retention,
)
from starsift.jobs.rehearsals.tables import (
    simulate_compaction,
    simulate_log_retention,
    simulate_external_reads,
)
from starsift.jobs.score import backfill, start_feed, start_scoring
from starsift.jobs.train import fit_and_release
from starsift.model.classifier import (
    DEFAULT_SETTINGS,
    counted_corpus,
    fit_from_term_counts,
    score,
    train_on_reviews,
)
from starsift.model.weights import WeightsModel
from starsift.operators import messages as message_formats
from starsift.operators.corpus import (
    TRAIN,
    build_corpus,
    drop_incomplete_reviews,
    split_name,
    with_clean_text,
)
from starsift.session import scratch_folder, run_concurrently
from starsift.sources.models import ModelStore
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import (
    PARQUET,
    open_stream,
    open_table,
    open_texts,
    read_table,
    stream_files,
    table_path,
)
from starsift.sources.topics import ArchivedTopic
from starsift.streaming.learning import IncrementalLearner
from starsift.streaming.runner import AVAILABLE_NOW, append_to_table
from starsift.streaming.scoring import score_messages

# ``word_pairs`` runs on the executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_TRAINING_BATCHES = 5


def _load_training_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_reviews(open_texts(spark, data_dir))


def _train_and_save_model(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    model_path = f"{work_dir}/model"
    ModelStore(spark, model_path).save(
        train_on_reviews(_load_training_reviews(spark, data_dir))
    )
    return model_path


def _prepare_weights_model(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    model_path = f"{work_dir}/model"
    tables = (
        open_table(spark, data_dir, name) for name in ("model_weights", "stop_words")
    )
    ModelStore(spark, model_path).save(WeightsModel.from_tables(*tables))
    return model_path


def stream_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic as a stream, write the predictions to a table and a feed, and return the table."""
    work_dir = scratch_folder(spark, "scoring")
    topic_path = table_path(data_dir, "review_messages")
    output_path = f"{work_dir}/streaming_predictions"
    model_path = _train_and_save_model(spark, data_dir, work_dir)
    start_scoring(
        spark,
        topic_path,
        model_path,
        output_path,
        f"{work_dir}/feed",
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    return (
        predictions_table(spark, output_path)
        .read()
        .select(
            "message_offset",
            "seq_no",
            "short_text",
            "score",
            "predicted_sentiment",
            "sentiment_value",
        )
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a minimal scoring stream that applies the model in the query plan and writes directly to a file sink."""
    output_path = scratch_folder(spark, "streaming_predictions")
    model = train_on_reviews(_load_training_reviews(spark, data_dir))
    messages = open_stream(spark, data_dir, "review_messages")
    append_to_table(
        score_messages(model, messages), output_path, AVAILABLE_NOW
    ).awaitTermination()
    return read_table(spark, output_path, schemas.SCORED_MESSAGES).drop(
        "stored_at", "model_version", "old_sentiment"
    )


def stream_scoring_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring stream mid-batch, restart it, and count how many times each message was written."""
    work_dir = scratch_folder(spark, "restart")
    messages = open_table(spark, data_dir, "review_messages")
    predictions = simulate_restart(
        messages, _train_and_save_model(spark, data_dir, work_dir), work_dir
    )
    return predictions.groupBy("message_offset").agg(
        F.min("seq_no").alias("seq_no"),
        count("*").alias("times_stored"),
        F.min("run_no").alias("run_no"),
        F.min("sentiment_value").alias("sentiment_value"),
    )


def stream_topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive topic files as they are consumed, and count how many times each message is written and retained."""
    work_dir = scratch_folder(spark, "retention")
    messages = open_table(spark, data_dir, "review_messages")
    return simulate_topic_retention(
        messages, _prepare_weights_model(spark, data_dir, work_dir), work_dir
    )


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap to a model trained on a different split, and report which version scored each message."""
    train_filters = {
        f"seed_{seed}": split_name(seed) == TRAIN
        for seed in (DEFAULT_SEED, DEFAULT_SEED + 1)
    }
    flag_cols = [condition.alias(name) for name, condition in train_filters.items()]
    with counted_corpus(
        build_corpus(_load_training_reviews(spark, data_dir)),
        DEFAULT_SETTINGS,
        *flag_cols,
    ) as term_counts:
        models = run_concurrently(
            spark,
            lambda flag: fit_from_term_counts(term_counts.where(flag)),
            train_filters,
            2,
        )
    messages = open_table(spark, data_dir, "review_messages")
    predictions = simulate_model_swap(
        messages, *models, scratch_folder(spark, "model-swap")
    )
    return predictions.select(
        "message_offset", "batch_no", "model_version", "sentiment_value"
    )


def stream_incremental_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on the topic in five batches, comparing each batch against a static baseline model."""
    work_dir = scratch_folder(spark, "learning")
    learner = IncrementalLearner(
        spark, _train_and_save_model(spark, data_dir, work_dir), f"{work_dir}/learner"
    )
    topic = ArchivedTopic(spark, f"{work_dir}/topic")
    for batch_df in split_by_offset(
        open_table(spark, data_dir, "review_messages"), _NUM_TRAINING_BATCHES
    ):
        topic.publish(batch_df)
        learner.start(topic.stream(), AVAILABLE_NOW).awaitTermination()
    return learner.progress()


def stream_drift_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train incrementally on a topic with vocabulary drift, whose headers mark scores as classes or star ratings."""
    work_dir = scratch_folder(spark, "learning")
    learner = IncrementalLearner(
        spark, _train_and_save_model(spark, data_dir, work_dir), f"{work_dir}/learner"
    )
    for batch_df in split_by_offset(
        open_table(spark, data_dir, "rated_messages"), _NUM_TRAINING_BATCHES
    ):
        batch_df.write.mode("append").parquet(f"{work_dir}/topic")
        learner.start(
            stream_files(spark, f"{work_dir}/topic", PARQUET, schemas.RATED_TOPIC),
            AVAILABLE_NOW,
        ).awaitTermination()
    return learner.progress()


def word_pairs(text: str | None) -> str:
    """A cleaner that keeps negations with their words: "Not good, don't!" gives "not_good good_don't"."""
    words = re.findall("[A-Za-z0-9']+", (text or "").replace("<br />", " "))
    return " ".join(map("_".join, pairwise(words))).lower()


def _compare_stream_and_batch_predictions(
    spark: SparkSession,
    data_dir: str,
    in_memory_model: PipelineModel,
    model_path: str,
    cleaner=None,
) -> DataFrame:
    """Join the saved model's streaming predictions with ``clean_text`` and the in-memory model's batch predictions."""
    output_path = scratch_folder(spark, "streaming_predictions")
    topic_path = table_path(data_dir, "review_messages")
    start_scoring(
        spark,
        topic_path,
        model_path,
        output_path,
        interval=AVAILABLE_NOW,
        cleaner=cleaner,
    ).awaitTermination()
    decoded_df = message_formats.decode_messages(
        open_texts(spark, data_dir, "review_messages")
    )
    offline_df = score(
        in_memory_model,
        with_clean_text(decoded_df, "message_text", resolve_cleaner(cleaner)),
    ).select(
        "message_offset",
        "clean_text",
        col("prediction").cast("int").alias("offline_value"),
        array_max("probability").alias("offline_confidence"),
    )
    return (
        predictions_table(spark, output_path).read().join(offline_df, "message_offset")
    )


def own_cleaner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a custom bigram cleaner, then score the topic as a stream using the same cleaner."""
    store_path = scratch_folder(spark, "own-cleaner")
    model = fit_and_release(open_texts(spark, data_dir), store_path, cleaner=word_pairs)
    comparison_df = _compare_stream_and_batch_predictions(
        spark, data_dir, model, store_path, word_pairs
    )
    return comparison_df.select(
        "message_offset", "clean_text", "sentiment_value", "confidence", "offline_value"
    )


def adopt_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with a pipeline saved in the standard MLlib format, as an external application would save it."""
    model = train_on_reviews(_load_training_reviews(spark, data_dir))
    model_path = scratch_folder(spark, "plain-model")
    model.write().session(spark).save(model_path)
    return _compare_stream_and_batch_predictions(
        spark, data_dir, model, model_path
    ).selectExpr(
        "message_offset",
        "sentiment_value",
        "confidence",
        "offline_value AS original_value",
        "offline_confidence AS original_confidence",
    )


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the predictions table during concurrent appends and streaming reads, and count each row's copies."""
    predictions = open_table(spark, data_dir, "streaming_predictions")
    return simulate_compaction(predictions, scratch_folder(spark, "compaction"))


def stream_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to the predictions log with a slow and a late-joining consumer, and count each row's copies."""
    predictions = open_table(spark, data_dir, "streaming_predictions")
    return simulate_log_retention(predictions, scratch_folder(spark, "log-retention"))


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model, then rescore a copy of the stored streaming predictions in place."""
    work_dir = scratch_folder(spark, "backfill")
    output_path = f"{work_dir}/streaming_predictions"
    start_feed(
        open_stream(spark, data_dir, "streaming_predictions"),
        output_path,
        interval=AVAILABLE_NOW,
    ).awaitTermination()
    return backfill(
        spark, output_path, _train_and_save_model(spark, data_dir, work_dir)
    ).select(
        "seq_no",
        "stored_at",
        "short_text",
        "score",
        "old_sentiment",
        "predicted_sentiment",
        "sentiment_value",
    )


def share_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what an external reader sees in both predictions tables after streaming, backfill, compaction and a move."""
    work_dir = scratch_folder(spark, "sharing")
    predictions = open_table(spark, data_dir, "streaming_predictions")
    return simulate_external_reads(
        predictions, _prepare_weights_model(spark, data_dir, work_dir), work_dir
    )
