"""Online learning: update the classifier's weights from labelled messages in the stream.

MLlib cannot resume training, so this module applies one gradient step per micro-batch to the regression.
The text-processing stages and term weights stay frozen. Spark scores the rows and aggregates the
gradient, and only the per-bucket sums are collected to the driver.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starsift.frames import create_local_df
from starsift.functions.labels import (
    CLASS_INDEXES,
    CLASS_NAMES,
    parse_label_by_kind,
    parse_message_label,
)
from starsift.functions.text import Cleaner, resolve_cleaner
from starsift.model.classifier import ModelStages, get_weight_matrix, with_weights
from starsift.operators.corpus import with_clean_text
from starsift.operators.evaluation import log_loss
from starsift.operators.features import vector_entries
from starsift.operators.messages import decode_messages
from starsift.session import cached
from starsift.sources.batches import BatchLog
from starsift.sources.models import ModelStore
from starsift.streaming.runner import DEFAULT_TRIGGER_INTERVAL, for_each_batch
from starsift.streaming.sinks import RunningResult

_WEIGHTS_SCHEMA = "base_version int, bucket_no int, " + ", ".join(
    f"w_{name} double" for name in CLASS_NAMES
)
_PREDICTIONS_SCHEMA = (
    "message_offset bigint, seq_no bigint, label int, "
    "probability array<double>, frozen_probability array<double>"
)


def _argmax(probability_col: str) -> Column:
    return array_position(probability_col, array_max(probability_col)) - 1


class IncrementalLearner:
    """Score each batch with the current weights, then train on its labelled messages.

    ``damping`` shrinks the update for buckets that appear in few messages of a batch. Weights are
    persisted after every batch, so a restart resumes from them and a replayed batch is not applied
    twice. They are only valid for their base model, so the learner is pinned to that model version.

    A message's ``score`` is treated as its class label, unless the stream has a ``score_kind`` column
    that specifies how to interpret it.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        path: str,
        damping: float = 20.0,
        cleaner: Cleaner | None = None,
    ):
        self._spark = spark
        self._path = path
        self._damping = damping
        self._clean = resolve_cleaner(cleaner)
        self._weights = RunningResult(spark, f"{path}/weights", _WEIGHTS_SCHEMA)
        self.predictions = BatchLog(spark, f"{path}/predictions", _PREDICTIONS_SCHEMA)
        model_store = ModelStore(spark, model_path, cleaner)
        if saved_row := self._weights.read().first():
            self._base_version = saved_row.base_version
            self._base = model_store.load_version(saved_row.base_version)
        else:
            self._base_version, self._base = model_store.load()
        if not isinstance(self._base, PipelineModel):
            raise TypeError(
                "learning goes on from a fitted model, not from exported weights"
            )

    def start(
        self, messages: DataFrame, interval: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start scoring and training on a stream of topic messages."""
        return for_each_batch(messages, self._score_and_learn, self._path, interval)

    def weights(self, before: int | None = None) -> np.ndarray:
        """Return the weight matrix as of the latest batch, or the latest batch earlier than ``before``."""
        stored_weights = self._weights.read(before).toArrow().sort_by("bucket_no")
        if not stored_weights.num_rows:
            return get_weight_matrix(self._base)
        return np.column_stack([stored_weights[f"w_{name}"] for name in CLASS_NAMES])

    def model(self) -> PipelineModel:
        """Return the model with the current weights. Save it to a model store for scoring jobs to use it."""
        return with_weights(self._spark, self._base, self.weights())

    def progress(self) -> DataFrame:
        """Return per-batch accuracy and log loss for the updated and frozen models, on messages unseen by both."""
        label = col("label")
        metrics = []
        for prefix in ("", "frozen_"):
            probability_col = f"{prefix}probability"
            loss = when(label.isNotNull(), log_loss(get(probability_col, label)))
            metrics.append(
                avg((_argmax(probability_col) == label).cast("int")).alias(
                    f"{prefix}accuracy"
                )
            )
            metrics.append(avg(loss).alias(f"{prefix}log_loss"))
        return (
            self.predictions.read()
            .groupBy("batch_no")
            .agg(
                count("*").alias("n_messages"),
                count(label).alias("n_labelled"),
                *metrics,
            )
        )

    def _score_and_learn(self, messages: DataFrame, batch_no: int) -> None:
        weights = self.weights(before=batch_no)
        with cached(self._scored(messages, weights)) as scored_df:
            if self.predictions.append(scored_df, batch_no) is None:
                return
            updated_weights = weights - self._step(
                scored_df.where(col("label").isNotNull()), len(weights)
            )
        rows = (
            (self._base_version, bucket, *row)
            for bucket, row in enumerate(updated_weights.tolist())
        )
        self._weights.replace(
            create_local_df(self._spark, rows, _WEIGHTS_SCHEMA), batch_no
        )

    def _scored(self, messages: DataFrame, weights: np.ndarray) -> DataFrame:
        score = col("score")
        label = (
            parse_label_by_kind(score, col("score_kind"))
            if "score_kind" in messages.columns
            else parse_message_label(score)
        )
        frozen_df = self._base.transform(
            with_clean_text(decode_messages(messages), "message_text", self._clean)
        ).select(
            "message_offset",
            "seq_no",
            label.alias("label"),
            vector_to_array("probability").alias("frozen_probability"),
            "features",
        )
        updated_model = ModelStages(
            *with_weights(self._spark, self._base, weights).stages
        ).regression
        return updated_model.transform(frozen_df).select(
            *frozen_df.columns, vector_to_array("probability").alias("probability")
        )

    def _step(self, labelled_df: DataFrame, n_weights: int) -> np.ndarray:
        """Return the batch gradient, divided per bucket by an upper bound on the curvature of the loss.

        The bound guarantees that a step never increases the batch loss, regardless of batch size, so
        there is no learning rate to tune.
        """
        # Treat the intercepts as the weights of an extra bucket whose value is 1 for every message.
        intercept = struct(
            lit(n_weights - 1).alias("bucket_no"), lit(1.0).alias("value")
        )
        residuals = [
            col("probability")[k] - (col("label") == k).cast("int")
            for k in CLASS_INDEXES
        ]
        feature_sum = aggregate(
            "entries", lit(0.0), lambda acc, entry: acc + entry["value"]
        )
        bucket_sums_df = (
            labelled_df.withColumn(
                "entries", array_append(vector_entries("features"), intercept)
            )
            .select("entries", array(feature_sum / 2, *residuals).alias("factors"))
            .select("factors", inline("entries"))
            .groupBy("bucket_no")
            .agg(
                *(
                    F.sum(col("value") * col("factors")[i])
                    for i in range(len(residuals) + 1)
                )
            )
        )
        buckets, curvature, *gradient = (
            column.to_numpy() for column in bucket_sums_df.toArrow().columns
        )
        step = np.zeros((n_weights, len(residuals)))
        step[buckets] = np.column_stack(gradient) / (curvature + self._damping)[:, None]
        return step
