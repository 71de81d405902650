"""Text features: tokenization, stop word removal, hashed term counts and TF-IDF weights.

The first three steps use the same MLlib stages as the model, so their output matches the model's
features exactly. They add the columns ``tokens``, ``kept_tokens`` and ``term_counts``.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    ln,
    lower,
    posexplode_outer,
    unwrap_udt,
)

from starsift.functions.numbers import total
from starsift.functions.text import or_empty

DEFAULT_BUCKETS = 10_000
# Tables with one row per bucket are collected and broadcast. This limit keeps them below 100 MB.
MAX_BUCKETS = 2**20

# Stop word lists up to this size are serialized with the tasks; larger ones are applied with a join.
MAX_INLINE_STOP_WORDS = 10_000


def make_tokenizer() -> Tokenizer:
    """Create a tokenizer that lowercases and splits on each ASCII whitespace character, keeping inner empty tokens."""
    return Tokenizer(inputCol="clean_text", outputCol="tokens")


def make_stop_word_remover(words: Sequence[str] | None = None) -> StopWordsRemover:
    """Create a case-insensitive remover for the given stop words, defaulting to MLlib's English list."""
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="kept_tokens", locale="en_US"
    )
    return remover if words is None else remover.setStopWords(list(words))


def validate_buckets(buckets: int) -> int:
    if not 1 <= buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}, got {buckets}")
    return buckets


def make_hashing_tf(buckets: int = DEFAULT_BUCKETS) -> HashingTF:
    """Create a stage that counts tokens by hash bucket, which bounds the feature count without a vocabulary."""
    return HashingTF(
        inputCol="kept_tokens",
        outputCol="term_counts",
        numFeatures=validate_buckets(buckets),
    )


def explode_tokens(tokenized_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per token, with its position in ``token_no``."""
    # With a non-outer explode, Spark infers a filter on the array, which would tokenize each text twice.
    exploded_df = tokenized_df.select(
        *keys, posexplode_outer("tokens").alias("token_no", "token")
    )
    return exploded_df.where(col("token_no").isNotNull())


def _normalize_stop_words(stop_words: DataFrame, column: str) -> DataFrame:
    return stop_words.select(lower("word").alias(column))


def collect_stop_words(stop_words: DataFrame, limit: int) -> list[str] | None:
    """Collect the lowercased stop words, or return None if there are more than ``limit``."""
    words = [
        word for (word,) in _normalize_stop_words(stop_words, "word").take(limit + 1)
    ]
    return words if len(words) <= limit else None


def drop_stop_word_rows(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Drop rows whose ``column`` value is a stop word. The column must already be lowercase."""
    if (words := collect_stop_words(stop_words, inline_limit)) is not None:
        return df.where(~col(column).isin(words))
    return df.join(
        _normalize_stop_words(stop_words, column), column, "left_anti"
    ).select(*df.columns)


def remove_stop_words(
    tokenized_df: DataFrame,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add ``kept_tokens``: each review's tokens without stop words, preserving order and duplicates."""
    if (words := collect_stop_words(stop_words, inline_limit)) is not None:
        return make_stop_word_remover(words).transform(tokenized_df)

    # Deduplicate tokens per review before the join; AQE skew handling splits up the frequent ones.
    distinct_tokens = tokenized_df.select(
        "review_id", explode(array_distinct("tokens")).alias("token")
    )
    matched_tokens = distinct_tokens.join(
        _normalize_stop_words(stop_words, "token"), "token", "left_semi"
    )
    review_stop_words = matched_tokens.groupBy("review_id").agg(
        collect_list("token").alias("_listed")
    )
    kept_tokens = F.filter(
        "tokens", lambda token: ~array_contains("_listed", token).eqNullSafe(True)
    )
    return (
        tokenized_df.join(review_stop_words, "review_id", "left")
        .withColumn("kept_tokens", kept_tokens)
        .drop("_listed")
    )


def count_terms(
    documents: DataFrame, stop_words: DataFrame, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add the sparse vector ``term_counts`` to a DataFrame with a ``clean_text`` column."""
    filtered_df = remove_stop_words(make_tokenizer().transform(documents), stop_words)
    return make_hashing_tf(buckets).transform(filtered_df).drop("tokens", "kept_tokens")


def vector_entries(vector_col: str) -> Column:
    """Convert a sparse vector to an array of ``(bucket_no, value)`` structs without densifying it."""
    vector_struct = unwrap_udt(col(vector_col))
    return arrays_zip(
        vector_struct["indices"].alias("bucket_no"),
        vector_struct["values"].alias("value"),
    )


def explode_term_counts(term_counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per document and non-empty bucket, with its ``term_count``."""
    entries = term_counts_df.select(*keys, inline(vector_entries("term_counts")))
    return entries.select(
        *keys, "bucket_no", col("value").cast("int").alias("term_count")
    )


def with_bucket(
    df: DataFrame, column: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``bucket_no``, the HashingTF bucket of the term in ``column``. Spark SQL's ``hash`` would not match."""
    hashed_df = make_hashing_tf(buckets).transform(
        df.withColumn("kept_tokens", array(or_empty(col(column))))
    )
    bucket = get(unwrap_udt(col("term_counts"))["indices"], 0)
    return hashed_df.select(*df.columns, bucket.alias("bucket_no"))


def compute_idf(term_counts_df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Compute every bucket's ``doc_freq`` across the N documents, and ``idf = ln((N + 1) / (doc_freq + 1))``."""
    all_buckets = term_counts_df.sparkSession.range(
        validate_buckets(buckets), numPartitions=1
    ).select(col("id").cast("int").alias("bucket_no"), lit(0).alias("used"))
    occurrences = explode_term_counts(term_counts_df).select(
        "bucket_no", lit(1).alias("used")
    )
    doc_freq_df = (
        occurrences.union(all_buckets)
        .groupBy("bucket_no")
        .agg(total("used").alias("doc_freq"))
    )
    n_documents = term_counts_df.agg(count("*")).scalar()
    return doc_freq_df.withColumn("idf", ln((n_documents + 1) / (col("doc_freq") + 1)))


def compute_tf_idf(
    term_counts_df: DataFrame, is_training: Column, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return ``explode_term_counts`` for all reviews with a TF-IDF ``weight``. IDF is fitted on training rows only."""
    idf_df = compute_idf(term_counts_df.where(is_training), buckets)
    joined_df = explode_term_counts(term_counts_df, "review_id").join(
        broadcast(idf_df), "bucket_no"
    )
    weight = col("term_count") * col("idf")
    return joined_df.select(
        "review_id", "bucket_no", "term_count", weight.alias("weight")
    )
