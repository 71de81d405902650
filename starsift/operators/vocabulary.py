"""Term statistics for a corpus.

Common words are hot keys, so each operator aggregates by term before joining or ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
    window,
)

from starsift.functions.labels import CLASS_NAMES
from starsift.functions.numbers import total
from starsift.functions.rows import explode_to_rows
from starsift.functions.text import normalize_text, terms
from starsift.operators.features import (
    DEFAULT_BUCKETS,
    drop_stop_word_rows,
    explode_tokens,
    make_tokenizer,
    with_bucket,
)
from starsift.operators.ordering import top_rows_per_group


def explode_distinct_terms(documents_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct ``term`` in each document."""
    distinct_terms = array_distinct(terms(col("clean_text")))
    return documents_df.select(*keys, explode(distinct_terms).alias("term"))


def count_hash_collisions(
    documents_df: DataFrame,
    stop_words_df: DataFrame,
    num_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Return the distinct token count and the most frequent token for each non-empty hash bucket."""
    token_counts_df = (
        explode_tokens(make_tokenizer().transform(documents_df))
        .groupBy("token")
        .count()
    )
    hashed_df = with_bucket(
        drop_stop_word_rows(token_counts_df, "token", stop_words_df),
        "token",
        num_buckets,
    )
    return hashed_df.groupBy("bucket_no").agg(
        count("*").alias("n_distinct"),
        F.sum("count").alias("n_occurrences"),
        min_by("token", struct(-col("count"), "token")).alias("top_token"),
        F.max("count").alias("top_occurrences"),
    )


def rank_class_terms(
    corpus_df: DataFrame,
    stop_words_df: DataFrame,
    limit: int = 50,
    min_reviews: int = 5,
) -> DataFrame:
    """Return the most discriminative terms for each class.

    Terms are ranked by ``(n_in + 1) / (n_out + 1)``, where ``n_in`` and ``n_out`` are the term's
    document frequencies inside and outside the class.
    """
    doc_freq_df = (
        explode_distinct_terms(corpus_df, "label")
        .groupBy("term")
        .agg(
            count("*").alias("n_all"),
            *(
                count_if(col("label") == index).alias(name)
                for index, name in enumerate(CLASS_NAMES)
            ),
        )
    )
    class_rows = explode_to_rows(
        {"sentiment": name, "n_in": col(name), "n_out": col("n_all") - col(name)}
        for name in CLASS_NAMES
    )
    candidates_df = (
        drop_stop_word_rows(doc_freq_df, "term", stop_words_df)
        .select("term", class_rows)
        .where(col("n_in") >= min_reviews)
        .withColumn("ratio", (col("n_in") + 1) / (col("n_out") + 1))
    )
    order_by = [desc("ratio"), desc("n_in"), asc("term")]
    ranked_df = top_rows_per_group(
        candidates_df, "sentiment", order_by, limit, "rank_no"
    )
    return ranked_df.select("sentiment", "rank_no", "term", "n_in", "n_out", "ratio")


def compute_unseen_term_rate(
    decoded_messages_df: DataFrame, corpus_df: DataFrame
) -> DataFrame:
    """Compute the hourly out-of-vocabulary rate: the share of message term occurrences not in the corpus."""
    message_terms = terms(normalize_text(col("message_text")))
    windowed_df = decoded_messages_df.select(
        window("sent_at", "1 hour"), "message_text"
    )
    # Count each message once: at its first term, or at its null row if it has no terms.
    term_counts_df = (
        windowed_df.select(
            "window.start", posexplode_outer(message_terms).alias("position", "term")
        )
        .groupBy(col("start").alias("hour_start"), "term")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("n_messages"),
            count("term").alias("n_terms"),
        )
    )
    vocabulary_df = (
        explode_distinct_terms(corpus_df).distinct().withColumn("known", lit(True))
    )
    hourly_df = (
        term_counts_df.join(vocabulary_df, "term", "left")
        .groupBy("hour_start")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.sum("n_terms").alias("n_terms"),
            total(when(col("known").isNull(), col("n_terms"))).alias("n_unseen"),
        )
    )
    return hourly_df.withColumn("unseen_rate", try_divide("n_unseen", "n_terms"))
