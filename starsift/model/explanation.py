"""Interpreting a fitted model: its weights, its top terms and per-prediction explanations."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    transform,
)

from starsift.frames import create_local_df
from starsift.functions.labels import CLASS_NAMES, class_name
from starsift.functions.numbers import total
from starsift.functions.rows import explode_to_rows
from starsift.model.classifier import ModelStages
from starsift.model.weights import INTERCEPT_BUCKET
from starsift.operators.features import with_bucket
from starsift.operators.ordering import top_rows_per_group
from starsift.operators.vocabulary import explode_distinct_terms

WEIGHTS_SCHEMA = "bucket_no int, idf double, " + ", ".join(
    f"w_{name} double" for name in CLASS_NAMES
)

# Ranking sorts one row per word, which takes at least ten times as much space as the text.
BYTES_PER_TASK = 8 * 2**20
_ID_BYTES = 8


def build_weights_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Build a table of each bucket's ``idf`` and class weights. Bucket -1 holds the intercepts."""
    stages = ModelStages(*model.stages)
    intercepts = (
        INTERCEPT_BUCKET,
        None,
        *stages.regression.interceptVector.toArray().tolist(),
    )
    idf = stages.idf.idf.toArray().tolist()
    class_weights = stages.regression.coefficientMatrix.toArray().tolist()
    return create_local_df(
        spark, [intercepts, *zip(range(len(idf)), idf, *class_weights)], WEIGHTS_SCHEMA
    )


def _with_contributions(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``pushes``: the mean-centred contribution of one occurrence of ``term`` to each class's score.

    Contributions are centred because adding a constant to all three scores leaves the probabilities unchanged.
    """
    weights = [col(f"w_{name}") for name in CLASS_NAMES]
    contributions = array(
        *(col("idf") * (weight - sum(weights) / len(weights)) for weight in weights)
    )
    bucket_contributions = build_weights_table(df.sparkSession, model).select(
        "bucket_no", contributions.alias("pushes")
    )
    hashed = with_bucket(
        df, "term", ModelStages(*model.stages).counter.getNumFeatures()
    )
    return hashed.join(broadcast(bucket_contributions), "bucket_no", "left")


def get_top_terms(
    model: PipelineModel, corpus: DataFrame, limit: int = 20, min_percent: int = 1
) -> DataFrame:
    """Return the terms that contribute most to each class, among those in at least ``min_percent`` of the reviews."""
    n_corpus = corpus.agg(count("*")).scalar()
    stop_words = [
        word.lower() for word in ModelStages(*model.stages).remover.getStopWords()
    ]
    frequent_terms = (
        explode_distinct_terms(corpus)
        .where(~col("term").isin(stop_words))
        .groupBy("term")
        .agg(count("*").alias("n_reviews"))
        .where(col("n_reviews") * 100 >= n_corpus * min_percent)
    )
    per_class = explode_to_rows(
        {"sentiment": name, "push": get("pushes", index)}
        for index, name in enumerate(CLASS_NAMES)
    )
    contributions = _with_contributions(frequent_terms, model).select(
        "term", "n_reviews", per_class
    )
    ranked = top_rows_per_group(
        contributions, "sentiment", [desc("push"), asc("term")], limit, "rank_no"
    )
    return ranked.select("sentiment", "term", "rank_no", "push", "n_reviews")


def _explode_word_counts(scored: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct non-empty word in ``kept_tokens``, or a single null ``term`` if there are none.

    Words are counted within each row by run-length encoding the sorted array.
    """
    words = col("words")
    run_ends = col("run_ends")
    indices = transform(words, lambda _, i: i)
    runs = scored.withColumn(
        "words", sort_array(array_remove("kept_tokens", ""))
    ).withColumn(
        "run_ends",
        F.filter(indices, lambda i: ~get(words, i).eqNullSafe(get(words, i + 1))),
    )
    previous_end = coalesce(get(run_ends, col("run") - 1), lit(-1))
    return runs.select("*", posexplode_outer(run_ends).alias("run", "end")).select(
        *keys,
        get(words, col("end")).alias("term"),
        (col("end") - previous_end).alias("term_count"),
    )


def _repartition_by_size(documents: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition by ``review_id`` into partitions of at most about ``bytes_per_task``, with at least one per core."""
    [total_bytes] = documents.agg(total(octet_length("clean_text") + _ID_BYTES)).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return documents.repartition(
        max(parallelism, math.ceil(total_bytes / bytes_per_task)), "review_id"
    )


def explain_predictions(
    model: PipelineModel,
    documents: DataFrame,
    limit: int = 5,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Return the ``limit`` words that contribute most to each review's predicted class.

    ``contribution`` is what all occurrences of the word add to that class's score, relative to the mean of
    the three scores. A review with no tokens left after preprocessing gets one row with a null ``term``.

    The texts are measured and shuffled once, before tokenization, so more reviews produce more tasks
    rather than larger ones, regardless of input file size. ``bytes_per_task`` never affects the
    result.
    """
    scored = model.transform(_repartition_by_size(documents, bytes_per_task)).select(
        "review_id",
        "prediction",
        array_max(vector_to_array("probability")).alias("confidence"),
        "kept_tokens",
    )
    word_counts = _explode_word_counts(scored, "review_id", "prediction", "confidence")
    contribution = col("term_count") * get("pushes", col("prediction").cast("int"))
    word_contributions = _with_contributions(word_counts, model).withColumn(
        "contribution", contribution
    )
    order_by = [desc("contribution"), asc("term")]
    return top_rows_per_group(
        word_contributions, "review_id", order_by, limit, "rank_no"
    ).select(
        "review_id",
        class_name(col("prediction")).alias("predicted_sentiment"),
        "confidence",
        "rank_no",
        "term",
        "term_count",
        "contribution",
    )
