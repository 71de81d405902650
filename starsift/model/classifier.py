"""Fitting and applying the classifier.

A model is an MLlib ``PipelineModel`` of five stages: tokenizer, stop-word remover, hashed term
counts, inverse document frequency and multinomial logistic regression.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, StopWordsRemover, Tokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col

from starsift.functions.draws import DEFAULT_SEED
from starsift.functions.labels import CLASS_NAMES
from starsift.functions.text import Cleaner, resolve_cleaner, or_empty
from starsift.operators.corpus import TRAIN, build_corpus, split_name, with_clean_text
from starsift.operators.features import (
    DEFAULT_BUCKETS,
    make_stop_word_remover,
    make_hashing_tf,
    make_tokenizer,
)
from starsift.session import cached

# Declaring the classes keeps all three in the model even if one is missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(CLASS_NAMES)}}
# Maximum number of partial gradients that one task merges; determines the tree aggregation depth.
_TREE_FAN_IN = 100
_INTERMEDIATE_COLUMNS = (
    "tokens",
    "kept_tokens",
    "term_counts",
    "features",
    "rawPrediction",
)


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. ``regularisation`` is the L2 strength; ``stop_words`` defaults to MLlib's English list."""

    buckets: int = DEFAULT_BUCKETS
    iterations: int = 10
    regularisation: float = 0.0
    stop_words: tuple[str, ...] | None = None

    def text_steps(self) -> list[Transformer]:
        """Return the stateless stages that transform ``clean_text`` into ``term_counts``."""
        return [
            make_tokenizer(),
            make_stop_word_remover(self.stop_words),
            make_hashing_tf(self.buckets),
        ]


DEFAULT_SETTINGS = ModelSettings()


class ModelStages(NamedTuple):
    """Named access to a model's stages: ``ModelStages(*model.stages)``."""

    tokenizer: Tokenizer
    remover: StopWordsRemover
    counter: HashingTF
    idf: IDFModel
    regression: LogisticRegressionModel


@contextmanager
def counted_corpus(
    corpus: DataFrame, settings: ModelSettings, *kept: Column | str
) -> Iterator[DataFrame]:
    """Yield ``label``, ``term_counts`` and the ``kept`` columns, cached for the duration of the block.

    Each fit scans its input three times, and model selection runs many fits. Tokenization is the most
    expensive step, so the cache is materialized up front, before concurrent fits can race to compute it.
    """
    term_counts = PipelineModel(settings.text_steps()).transform(corpus)
    with cached(term_counts.select("label", "term_counts", *kept)) as cached_df:
        cached_df.count()
        yield cached_df


def fit_from_term_counts(
    term_counts: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    weight: Column | None = None,
) -> PipelineModel:
    """Fit the IDF and logistic regression stages on the ``label`` and ``term_counts`` columns."""
    if term_counts.isEmpty():
        raise ValueError("there are no reviews to train on")
    idf = IDF(inputCol="term_counts", outputCol="features").fit(term_counts)
    train_df = idf.transform(term_counts).withMetadata("label", _LABEL_METADATA)
    n_partitions = max(term_counts.rdd.getNumPartitions(), 1)
    regression = LogisticRegression(
        family="multinomial",
        maxIter=settings.iterations,
        regParam=settings.regularisation,
        aggregationDepth=max(2, math.ceil(math.log(n_partitions, _TREE_FAN_IN))),
    )
    if weight is not None:
        train_df = train_df.withColumn("weight", weight)
        regression = regression.setWeightCol("weight")
    return PipelineModel([*settings.text_steps(), idf, regression.fit(train_df)])


def fit_model(
    corpus: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Fit the full pipeline on all rows of a corpus with ``clean_text`` and ``label``."""
    with counted_corpus(corpus, settings) as term_counts:
        return fit_from_term_counts(term_counts, settings)


def train_on_reviews(
    reviews: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    seed: int = DEFAULT_SEED,
    cleaner: Cleaner | None = None,
) -> PipelineModel:
    """Fit the model on the training split of raw reviews."""
    return fit_model(
        build_corpus(reviews, resolve_cleaner(cleaner)).where(
            split_name(seed) == TRAIN
        ),
        settings,
    )


def get_weight_matrix(model: PipelineModel) -> np.ndarray:
    """Return the regression weights, with one column per class, one row per bucket and the intercepts in the last row."""
    regression = ModelStages(*model.stages).regression
    return np.vstack(
        [regression.coefficientMatrix.toArray().T, regression.interceptVector.toArray()]
    )


def with_weights(
    spark: SparkSession, model: PipelineModel, weights: np.ndarray
) -> PipelineModel:
    """Return a copy of the model with the given weights, laid out as in ``get_weight_matrix``.

    MLlib can only create a regression model by fitting. A fit with equal lower and upper bounds must
    return exactly those values, so one placeholder row per class is enough.
    """
    n_buckets, n_classes = weights[:-1].shape
    coefficients = Matrices.dense(n_classes, n_buckets, weights[:-1].ravel())
    intercepts = Vectors.dense(weights[-1])
    bounds = {
        "lowerBoundsOnCoefficients": coefficients,
        "upperBoundsOnCoefficients": coefficients,
        "lowerBoundsOnIntercepts": intercepts,
        "upperBoundsOnIntercepts": intercepts,
    }
    label = col("id").cast("double")
    placeholders = spark.range(n_classes, numPartitions=1).select(
        label.alias("label"),
        array_to_vector(array_repeat(label, n_buckets)).alias("features"),
    )
    regression = LogisticRegression(family="multinomial", maxIter=0, **bounds).fit(
        placeholders
    )
    for name in bounds:
        regression.clear(regression.getParam(name))
    return PipelineModel(
        list(ModelStages(*model.stages)._replace(regression=regression))
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the ``probability`` array to a batch or streaming DataFrame with ``clean_text``."""
    return _drop_intermediate_columns(model.transform(df))


def score_text(
    model: PipelineModel,
    df: DataFrame,
    text_col: str,
    cleaner: Cleaner | None = None,
    already_cleaned: bool = False,
) -> DataFrame:
    """Clean ``text_col`` as in training, unless ``already_cleaned``, and ``score`` it. Nulls are treated as empty strings."""
    return score(
        model,
        with_clean_text(
            df, text_col, or_empty if already_cleaned else resolve_cleaner(cleaner)
        ),
    )


def score_term_counts(model: PipelineModel, term_counts: DataFrame) -> DataFrame:
    """Like ``score``, but for the precomputed term counts from ``counted_corpus``."""
    stages = ModelStages(*model.stages)
    return _drop_intermediate_columns(
        stages.regression.transform(stages.idf.transform(term_counts))
    )


def _drop_intermediate_columns(scored: DataFrame) -> DataFrame:
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        scored = scored.withColumn("probability", vector_to_array("probability"))
    return scored.drop(*_INTERMEDIATE_COLUMNS)
