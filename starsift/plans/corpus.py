"""Plans that build the modelling corpus from the raw reviews table."""

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starsift.functions.labels import has_valid_score, sentiment_label, stars
from starsift.functions.text import make_cleaner_udf
from starsift.jobs import ingest
from starsift.operators import corpus
from starsift.session import scratch_folder
from starsift.sources.tables import open_table, open_texts

# Pickle by value so that executors can run ``keep_words_and_digits`` without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_WORD_PATTERN = re.compile(r"[^A-Za-z0-9']+")


def valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric star rating and sentiment label of each review with a valid score."""
    score = col("score")
    valid_df = open_table(spark, data_dir, "reviews").where(has_valid_score(score))
    return valid_df.select(
        "review_id", stars(score).alias("stars"), sentiment_label(score).alias("label")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized model input text for every review, regardless of its score."""
    return corpus.with_clean_text(open_texts(spark, data_dir)).select(
        "review_id", "clean_text"
    )


def keep_words_and_digits(text: str | None) -> str:
    """Lowercase the text, keeping ASCII letters, digits and apostrophes and collapsing the rest to single spaces."""
    return (
        _NON_WORD_PATTERN.sub(" ", (text or "").replace("<br />", " "))
        .strip(" ")
        .lower()
    )


def custom_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every review's text with a Python UDF instead of the built-in normalization."""
    cleaned_df = corpus.with_clean_text(
        open_texts(spark, data_dir), clean=make_cleaner_udf(keep_words_and_digits)
    )
    return cleaned_df.select("review_id", "clean_text")


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corpus of usable reviews with their labels and cleaned text."""
    return ingest.store_corpus(
        open_texts(spark, data_dir), scratch_folder(spark, "corpus")
    )


def review_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the reviews that training would drop, and count all reviews by outcome."""
    return ingest.quarantine_reviews(
        open_table(spark, data_dir, "reviews"), scratch_folder(spark, "rejected")
    )


def _load_usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.get_usable_reviews(open_table(spark, data_dir, "reviews"))


def split_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable review's label and its assignment in an 80/10/10 train/validation/test split."""
    return corpus.with_split(_load_usable_reviews(spark, data_dir)).select(
        "review_id", "label", "split"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the corpus and its three splits."""
    return split_corpus(spark, data_dir).agg(
        count("*").alias("corpus_size"), *corpus.split_counts()
    )


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 5,000 usable reviews, numbered from 0."""
    return corpus.sample_reviews(
        _load_usable_reviews(spark, data_dir).select("review_id", "label")
    ).select("review_id", "seq_no", "label")


def sequence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable review a replay sequence number, oldest first."""
    review_times_df = _load_usable_reviews(spark, data_dir).select(
        "review_id", "review_time"
    )
    return corpus.number_by_time(review_times_df).select(
        "review_id", "review_ts", "seq_no"
    )
