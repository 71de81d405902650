"""Plans for the model's text features (in long format) and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, size

from starsift.operators import features, vocabulary
from starsift.operators.corpus import TRAIN, build_corpus, in_split, with_clean_text
from starsift.operators.messages import decode_messages
from starsift.sources.tables import open_table, open_texts


def _load_clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clean_text(open_texts(spark, data_dir)).select(
        "review_id", "clean_text"
    )


def _load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "stop_words")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review and return one row per token, with its position."""
    return features.explode_tokens(
        features.make_tokenizer().transform(_load_clean_texts(spark, data_dir)),
        "review_id",
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each review and join the remaining tokens with ``|``."""
    tokenized_df = features.make_tokenizer().transform(
        _load_clean_texts(spark, data_dir)
    )
    return features.remove_stop_words(
        tokenized_df, _load_stop_words(spark, data_dir)
    ).select(
        "review_id",
        size("tokens").alias("n_tokens"),
        size("kept_tokens").alias("n_kept"),
        array_join("kept_tokens", "|").alias("kept_tokens"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per review and hash bucket."""
    term_counts_df = features.count_terms(
        _load_clean_texts(spark, data_dir), _load_stop_words(spark, data_dir)
    )
    return features.explode_term_counts(term_counts_df, "review_id")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each hash bucket over the full corpus."""
    corpus_df = build_corpus(open_texts(spark, data_dir))
    return features.compute_idf(
        features.count_terms(corpus_df, _load_stop_words(spark, data_dir))
    )


def tf_idf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for all splits, fitting the IDF weights on the training split only."""
    term_counts_df = features.count_terms(
        open_texts(spark, data_dir, "scored_reviews"), _load_stop_words(spark, data_dir)
    )
    return features.compute_tf_idf(term_counts_df, in_split(TRAIN))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tokens per hash bucket to assess whether there are enough buckets."""
    return vocabulary.count_hash_collisions(
        _load_clean_texts(spark, data_dir), _load_stop_words(spark, data_dir)
    )


def class_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most distinctive terms per class, ranked using document counts only."""
    return vocabulary.rank_class_terms(
        build_corpus(open_texts(spark, data_dir)), _load_stop_words(spark, data_dir)
    )


def unseen_term_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly out-of-vocabulary rate of the topic's messages relative to the corpus."""
    messages_df = decode_messages(open_texts(spark, data_dir, "review_messages"))
    return vocabulary.compute_unseen_term_rate(
        messages_df, build_corpus(open_texts(spark, data_dir))
    )
