"""Sentiment trends by product and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    trunc,
    try_divide,
    when,
    window,
    year,
)

from starsift.functions.labels import (
    CLASS_NAMES,
    UNKNOWN,
    class_counts,
    class_name,
    is_valid_class_index,
    sentiment_label,
    stars,
)
from starsift.functions.rows import explode_to_rows
from starsift.functions.times import review_date
from starsift.operators.corpus import get_usable_reviews
from starsift.operators.ordering import top_rows

# The moving average is computed in independent blocks of 2 ** 16 sequence numbers.
_BLOCK_BITS = 16


def _review_counts() -> list[Column]:
    return [
        count("*").alias("n_reviews"),
        count_if(col("label") == 0).alias("n_negative"),
    ]


def compute_monthly_trend(reviews_df: DataFrame) -> DataFrame:
    """Compute review volume, star-based sentiment and distinct products per month.

    Reviews with invalid timestamps are grouped under ``unknown``.
    """
    month = col("month")
    monthly_df = (
        get_usable_reviews(reviews_df)
        .groupBy(trunc(review_date(col("review_time")), "month").alias("month"))
        .agg(
            count("*").alias("n_reviews"),
            *(
                count_if(col("label") == index).alias(name)
                for index, name in enumerate(CLASS_NAMES)
            ),
            avg(stars(col("score"))).alias("mean_stars"),
            count_distinct("product_id").alias("n_products"),
        )
    )
    # Valid timestamps span fewer than 4,000 months, so this window partition stays small.
    running_total = F.sum("n_reviews").over(
        Window.partitionBy(month.isNull()).orderBy(month)
    )
    return monthly_df.select(
        coalesce(substring(month.cast("string"), 1, 7), lit(UNKNOWN)).alias(
            "review_month"
        ),
        *monthly_df.columns[1:],
        when(month.isNotNull(), running_total).alias("n_to_date"),
    )


def get_most_negative_products(
    reviews_df: DataFrame, limit: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Rank products with at least ``min_reviews`` reviews by their share of one- and two-star ratings."""
    products_df = (
        get_usable_reviews(reviews_df)
        .groupBy("product_id")
        .agg(*_review_counts())
        .where(col("n_reviews") >= min_reviews)
        .withColumn("negative_share", col("n_negative") / col("n_reviews"))
    )
    order_by = [desc("negative_share"), desc("n_reviews"), asc("product_id")]
    return top_rows(products_df, order_by, limit, "rank_no")


def compute_quarterly_change(reviews_df: DataFrame) -> DataFrame:
    """Compare each product's quarterly share of negative reviews with the previous calendar quarter."""
    quarter = col("quarter")
    negative_share = col("n_negative") / col("n_reviews")
    quarterly_df = (
        get_usable_reviews(reviews_df)
        .groupBy(
            "product_id",
            trunc(review_date(col("review_time")), "quarter").alias("quarter"),
        )
        .agg(*_review_counts())
        .where(quarter.isNotNull())
    )
    # Each product has at most one row per quarter, so popular products do not skew this window.
    product_window = Window.partitionBy("product_id").orderBy(quarter)
    is_consecutive = lag(quarter).over(product_window) == add_months(quarter, -3)
    return quarterly_df.select(
        "product_id",
        concat(year(quarter), lit("-Q"), F.quarter(quarter)).alias("review_quarter"),
        "n_reviews",
        negative_share.alias("negative_share"),
        when(is_consecutive, lag("n_reviews").over(product_window))
        .otherwise(0)
        .alias("previous_reviews"),
        when(is_consecutive, lag(negative_share).over(product_window)).alias(
            "previous_share"
        ),
    ).withColumn("share_change", col("negative_share") - col("previous_share"))


def compute_product_sentiment(scored_reviews_df: DataFrame) -> DataFrame:
    """Compare predicted sentiment with star-based labels for each product."""
    label = sentiment_label(col("score"))
    prediction = col("prediction")
    return scored_reviews_df.groupBy("product_id").agg(
        count("*").alias("n_reviews"),
        count(label).alias("n_rated"),
        count_if(label == 0).alias("n_low_stars"),
        *reversed(class_counts(class_name(prediction))),
        count_if(label == prediction).alias("n_agree"),
    )


def compute_moving_average(predictions_df: DataFrame, width: int = 100) -> DataFrame:
    """Compute the moving average of the class index over the trailing ``width`` sequence numbers.

    Rows with the same ``seq_no`` are aggregated first. They are then partitioned into blocks, and the
    tail of each block is replicated into the next, so that every block can be windowed independently.
    """
    block_size = 1 << _BLOCK_BITS
    if not 1 <= width <= block_size:
        raise ValueError(f"width must be between 1 and {block_size}, got {width}")
    seq_totals_df = (
        predictions_df.where(is_valid_class_index(col("sentiment_value")))
        .groupBy("seq_no")
        .agg(count("*").alias("n"), F.sum("sentiment_value").alias("points"))
    )
    block = shiftright("seq_no", _BLOCK_BITS)
    offset = pmod("seq_no", lit(block_size))
    block_assignments = [
        {"block": block, "place": offset},
        {"block": block + 1, "place": offset - block_size},
    ]
    blocked_df = seq_totals_df.select("*", explode_to_rows(block_assignments)).where(
        col("place") > -width
    )

    # Subtracting two cumulative sums costs the same at any width, unlike a sliding frame.
    block_window = Window.partitionBy("block").orderBy("place")
    cumulative_window = block_window.rangeBetween(Window.unboundedPreceding, 0)
    lagged_window = block_window.rangeBetween(Window.unboundedPreceding, -width)
    rolling_sums = {
        column: F.sum(column).over(cumulative_window)
        - coalesce(F.sum(column).over(lagged_window), lit(0))
        for column in ("n", "points")
    }
    return (
        blocked_df.withColumns(rolling_sums)
        .where(col("place") >= 0)
        .select(
            "seq_no",
            col("n").alias("n_rows"),
            (col("points") / col("n")).alias("mean_sentiment"),
        )
    )


def _class_shares(sentiment_col: str) -> list[Column]:
    return [
        try_divide(count_if(col(sentiment_col) == name), count("*")).alias(
            f"share_{name}"
        )
        for name in CLASS_NAMES
    ]


def compute_prediction_drift(
    predictions_df: DataFrame, test_predictions_df: DataFrame
) -> DataFrame:
    """Compute the stream's hourly class distribution and its total variation distance from the offline baseline."""
    baseline_df = (
        test_predictions_df.where(col("predicted_label").isin(*CLASS_NAMES))
        .agg(*_class_shares("predicted_label"))
        .select(struct("*"))
    )
    hourly_df = (
        predictions_df.where(col("predicted_sentiment").isin(*CLASS_NAMES))
        .groupBy(window("stored_at", "1 hour"))
        .agg(count("*").alias("n_rows"), *_class_shares("predicted_sentiment"))
        .withColumn("offline", baseline_df.scalar())
    )
    share_cols = [f"share_{name}" for name in CLASS_NAMES]
    distance = (
        sum(F.abs(col(column) - col("offline")[column]) for column in share_cols) / 2
    )
    return hourly_df.select(
        col("window.start").alias("hour_start"),
        "n_rows",
        *share_cols,
        distance.alias("distance"),
    )
