"""Scoring from a model's exported weights, without the fitted model.

A weights table has one row per hash bucket, with its ``idf`` and a weight per class. Bucket -1 holds
the intercepts. A text's logit for a class is the intercept plus the dot product of its sparse term
counts with the IDF-scaled weights. It is computed per row with native expressions, so it needs no
join, shuffle or Python UDF.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    exp,
    get,
    inline,
    struct,
    unwrap_udt,
)

from starsift import schemas
from starsift.frames import conform_to_schema
from starsift.functions.labels import CLASS_INDEXES, CLASS_NAMES
from starsift.functions.numbers import constant_array
from starsift.model.classifier import ModelSettings
from starsift.operators.features import (
    DEFAULT_BUCKETS,
    validate_buckets,
    count_terms,
    collect_stop_words,
)

log = logging.getLogger(__name__)

INTERCEPT_BUCKET = -1
# A served model embeds its stop word list, so the list size is capped.
MAX_SERVED_STOP_WORDS = 1_000_000

# Contributions are clipped to this magnitude so that their sum cannot overflow for any text length.
_MAX_CONTRIBUTION = 1e290


def read_token_contributions(
    weights: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> np.ndarray:
    """Return a token's contribution to each class logit: one row per bucket, with the intercepts last.

    Missing rows and null or non-finite values are treated as 0. Out-of-range buckets are ignored with
    a warning, so at most one row per bucket is collected to the driver.
    """
    weights = conform_to_schema(weights, schemas.MODEL_WEIGHTS)
    is_in_range = col("bucket_no").between(
        INTERCEPT_BUCKET, validate_buckets(buckets) - 1
    )
    if not weights.where(~is_in_range).isEmpty():
        log.warning(
            "the weights have rows beyond the %d buckets that texts are hashed into",
            buckets,
        )
    arrow_table = weights.where(is_in_range).limit(buckets + 2).toArrow()
    bucket_ids, *value_columns = (column.to_numpy() for column in arrow_table.columns)
    if len(np.unique(bucket_ids)) < len(bucket_ids):
        raise ValueError("the weights list a bucket twice")
    idf, *class_weights = (
        np.nan_to_num(column, nan=0, posinf=0, neginf=0) for column in value_columns
    )
    contributions = np.zeros((buckets + 1, len(CLASS_NAMES)))
    with np.errstate(over="ignore"):
        contributions[bucket_ids] = (
            np.column_stack(class_weights)
            * np.where(bucket_ids == INTERCEPT_BUCKET, 1, idf)[:, None]
        )
    return contributions.clip(-_MAX_CONTRIBUTION, _MAX_CONTRIBUTION)


def _with_scores(term_counts_df: DataFrame, contributions: np.ndarray) -> DataFrame:
    """Replace ``term_counts`` with ``prediction`` and ``probability``. Ties go to the lowest class index."""
    lookups = [
        constant_array(column.tolist(), "double") for column in contributions[:-1].T
    ]

    def add_contribution(logits: Column, entry: Column) -> Column:
        return array(
            *(
                logits[k] + entry["values"] * get(lookups[k], entry["indices"])
                for k in CLASS_INDEXES
            )
        )

    def predict_from_logits(logits: Column) -> Column:
        exp_logits = [exp(logits[k] - array_max(logits)) for k in CLASS_INDEXES]
        return struct(
            (array_position(logits, array_max(logits)) - 1)
            .cast("double")
            .alias("prediction"),
            array(*(x / sum(exp_logits) for x in exp_logits)).alias("probability"),
        )

    # Bind the vector to a lambda argument and expand the scores with a generator, so each is evaluated once.
    scores = F.transform(
        array(unwrap_udt("term_counts")),
        lambda counts: aggregate(
            arrays_zip(
                counts["indices"].alias("indices"), counts["values"].alias("values")
            ),
            constant_array(contributions[-1].tolist(), "double"),
            add_contribution,
            predict_from_logits,
        ),
    )
    return (
        term_counts_df.drop("prediction", "probability")
        .select("*", inline(scores))
        .drop("term_counts")
    )


def score_with_weights(
    documents: DataFrame,
    weights: DataFrame,
    stop_words: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``prediction`` and the ``probability`` array to reviews with a ``clean_text`` column.

    The stop word list can be any size. A review with no tokens is scored from the intercepts alone.
    """
    return _with_scores(
        count_terms(documents, stop_words, buckets),
        read_token_contributions(weights, buckets),
    )


@dataclass(frozen=True)
class WeightsModel:
    """Exported weights and stop words that a model store can serve like a fitted model, in batch or streaming."""

    pushes: list[list[float]]
    stop_words: list[str]

    @classmethod
    def from_tables(
        cls, weights: DataFrame, stop_words: DataFrame, buckets: int = DEFAULT_BUCKETS
    ) -> "WeightsModel":
        if (words := collect_stop_words(stop_words, MAX_SERVED_STOP_WORDS)) is None:
            raise ValueError(
                f"over {MAX_SERVED_STOP_WORDS} stop words cannot be served; use score_with_weights"
            )
        return cls(read_token_contributions(weights, buckets).tolist(), words)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability`` to a batch or streaming DataFrame with ``clean_text``."""
        stages = ModelSettings(
            len(self.pushes) - 1, stop_words=tuple(self.stop_words)
        ).text_steps()
        term_counts_df = (
            PipelineModel(stages).transform(documents).drop("tokens", "kept_tokens")
        )
        return _with_scores(term_counts_df, np.array(self.pushes))
