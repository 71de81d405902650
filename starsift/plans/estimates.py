"""Approximate statistics for tables that are too large to aggregate exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import sketches
from starsift.operators.corpus import build_corpus
from starsift.sources.tables import open_table, open_texts


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of the reviews."""
    return sketches.estimate_frequent_products(open_table(spark, data_dir, "reviews"))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and users for each sentiment, per year and overall."""
    return sketches.estimate_distinct_reach(open_table(spark, data_dir, "reviews"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per class and for the whole corpus."""
    corpus_df = build_corpus(open_texts(spark, data_dir))
    return sketches.estimate_vocabulary_size(
        corpus_df, open_table(spark, data_dir, "stop_words")
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review length percentiles per class."""
    return sketches.compute_length_quantiles(open_table(spark, data_dir, "reviews"))
