"""Approximate aggregates from mergeable sketches: one scan, fixed memory, and no shuffle of input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.frames import create_local_df
from starsift.functions.labels import CLASS_NAMES, class_name
from starsift.functions.numbers import total
from starsift.functions.text import or_empty, terms
from starsift.functions.times import review_year, format_year
from starsift.operators.corpus import get_usable_reviews
from starsift.operators.features import drop_stop_word_rows
from starsift.operators.records import STREAM_TEXT_LENGTH

ALL = "all"

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Per-task sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 128


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the sketch ignores empty strings.
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed_value, _HLL_LG_CONFIG_K)


def _distinct_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, True))


def _coalesce_rollup_key(column: str) -> Column:
    return coalesce(column, lit(ALL)).alias(column)


def estimate_frequent_products(
    reviews_df: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every product with at least ``min_share`` of the reviews, with its estimated count.

    The effective threshold is 75% of ``min_share``, to allow for estimation error.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.002 and 1, got {min_share}")
    threshold = 0.75 * min_share
    max_items = lit(_MAX_TRACKED_ITEMS)
    sketches_df = (
        reviews_df.where(col("product_id").isNotNull())
        .select("product_id", _merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("n"),
            call_function(
                "approx_top_k_accumulate", col("product_id"), max_items
            ).alias("sketch"),
        )
    )
    # Group by a constant: a global aggregate would also run on empty input, where the combine fails.
    merged_df = sketches_df.groupBy(lit(ALL)).agg(
        F.sum("n").alias("n_total"),
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / threshold))
    )
    return (
        merged_df.select(inline(top_items), "n_total")
        .where(col("count") >= threshold * col("n_total"))
        .toDF("product_id", "est_reviews", "n_total")
    )


def estimate_distinct_reach(reviews_df: DataFrame) -> DataFrame:
    """Estimate distinct products and users per year and class, with totals labelled ``all``.

    Totals are computed from the union of the group sketches, so an ID in several groups counts once.
    """
    sketches_df = (
        get_usable_reviews(reviews_df)
        .select(
            "label",
            "product_id",
            "user_id",
            review_year(col("review_time")).alias("year"),
            _merge_group(),
        )
        .groupBy("year", "label", "merge_group")
        .agg(
            count("*").alias("n"),
            _distinct_sketch("product_id").alias("products"),
            _distinct_sketch("user_id").alias("users"),
        )
        .withColumns(
            {
                "review_year": format_year(col("year")),
                "sentiment": class_name(col("label")),
            }
        )
    )
    cube_df = sketches_df.cube("review_year", "sentiment").agg(
        F.sum("n").alias("n_reviews"),
        _distinct_estimate("products").alias("est_products"),
        _distinct_estimate("users").alias("est_reviewers"),
    )
    return cube_df.select(
        _coalesce_rollup_key("review_year"),
        _coalesce_rollup_key("sentiment"),
        *cube_df.columns[2:],
    )


def estimate_vocabulary_size(
    corpus_df: DataFrame, stop_words_df: DataFrame
) -> DataFrame:
    """Count term occurrences and estimate distinct terms per class, with totals labelled ``all``."""
    terms_df = corpus_df.select(
        "label", explode(terms(col("clean_text"))).alias("term")
    )
    sketches_df = (
        drop_stop_word_rows(terms_df, "term", stop_words_df)
        .select("label", "term", _merge_group())
        .groupBy("label", "merge_group")
        .agg(count("*").alias("n"), _distinct_sketch("term").alias("terms"))
        .withColumn("sentiment", class_name(col("label")))
    )
    all_classes_df = create_local_df(
        corpus_df.sparkSession, [(name,) for name in CLASS_NAMES], "sentiment string"
    )
    rollup_df = (
        sketches_df.unionByName(all_classes_df, allowMissingColumns=True)
        .rollup("sentiment")
        .agg(
            total("n").alias("n_occurrences"),
            _distinct_estimate("terms").alias("est_terms"),
        )
    )
    return rollup_df.select(
        _coalesce_rollup_key("sentiment"), "n_occurrences", "est_terms"
    )


def compute_length_quantiles(
    reviews_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute raw text length percentiles per class, and count the texts the stream would truncate.

    This uses a histogram of lengths, which is as compact as a quantile sketch but exact. Its partial
    counts are also merged across all reducers rather than by one reducer per class.
    """
    length, n = col("length"), col("n")
    histogram_df = (
        get_usable_reviews(reviews_df)
        .groupBy("label", F.length(or_empty(col("review_text"))).alias("length"))
        .agg(count("*").alias("n"))
    )
    class_window = Window.partitionBy("label")
    cumulative_percent = (
        100 * F.sum(n).over(class_window.orderBy(length)) / F.sum(n).over(class_window)
    )
    stats_df = (
        histogram_df.withColumn("percent_up_to", cumulative_percent)
        .groupBy("label")
        .agg(
            F.sum(n).alias("n_reviews"),
            total(when(length > STREAM_TEXT_LENGTH, n)).alias(
                f"n_over_{STREAM_TEXT_LENGTH}"
            ),
            F.max(length).alias("max_length"),
            *(
                F.min(when(col("percent_up_to") >= percent, length)).alias(
                    f"p{percent}"
                )
                for percent in percentiles
            ),
        )
    )
    return stats_df.select(
        class_name(col("label")).alias("sentiment"), *stats_df.columns[1:]
    )
