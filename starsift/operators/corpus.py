"""Build the labelled corpus from raw reviews, then split and sample it."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    log2,
    row_number,
    try_divide,
    when,
)

from starsift.functions.draws import DEFAULT_SEED, uniform_draw
from starsift.functions.labels import has_valid_score, sentiment_label
from starsift.functions.rows import explode_to_rows
from starsift.functions.text import normalize_text
from starsift.functions.times import parse_review_timestamp
from starsift.operators.ordering import number_rows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLIT_FRACTIONS = (0.8, 0.1, 0.1)

KEPT = "kept"
OUTCOMES = ("no_score", "bad_score", "no_product", "no_time", KEPT)


def is_usable() -> Column:
    """Return whether a review is usable for training: it has a valid score, a product ID and a review time."""
    score = col("score")
    return (
        score.isNotNull()
        & has_valid_score(score)
        & col("product_id").isNotNull()
        & col("review_time").isNotNull()
    )


def drop_incomplete_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null or empty product ID or time. A CSV export cannot distinguish empty from null."""
    return reviews.where((col("product_id") != "") & (col("review_time") != ""))


def get_usable_reviews(reviews: DataFrame) -> DataFrame:
    """Return the usable reviews with their ``label``, without filtering on text or deduplicating reposts."""
    return reviews.where(is_usable()).withColumn("label", sentiment_label(col("score")))


def with_clean_text(
    df: DataFrame,
    text_col: str = "review_text",
    clean: Callable[[Column], Column] = normalize_text,
) -> DataFrame:
    """Add ``clean_text``. For custom cleaning, pass a UDF from ``make_cleaner_udf`` as ``clean``."""
    return df.withColumn("clean_text", clean(col(text_col)))


def build_corpus(
    reviews: DataFrame, clean: Callable[[Column], Column] = normalize_text
) -> DataFrame:
    """Build the modelling corpus: the cleaned text, label, product and time of every usable review."""
    cleaned_df = with_clean_text(get_usable_reviews(reviews), clean=clean)
    return cleaned_df.select(
        "review_id", "clean_text", "label", "product_id", "review_time"
    )


def _validation_outcome() -> Column:
    failure_conditions = (
        col("score").isNull(),
        ~has_valid_score(col("score")),
        col("product_id").isNull(),
        col("review_time").isNull(),
    )
    return coalesce(
        *(
            when(condition, reason)
            for condition, reason in zip(failure_conditions, OUTCOMES)
        ),
        lit(KEPT),
    )


def get_rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews excluded from training, unchanged, each with the first ``reason`` that applies."""
    return reviews.where(~is_usable()).withColumn("reason", _validation_outcome())


def count_outcomes(reviews: DataFrame) -> DataFrame:
    """Count reviews by validation outcome (kept, or the rejection reason), including zero counts."""
    outcome = col("outcome")
    is_text_null = col("review_text").isNull()
    counts = reviews.withColumn("outcome", _validation_outcome()).agg(
        F.count("*").alias("everything"),
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        *(
            count_if((outcome == name) & is_text_null).alias(f"{name}_no_text")
            for name in OUTCOMES
        ),
    )
    return counts.select(
        explode_to_rows(
            {
                "outcome": name,
                "n_reviews": col(name),
                "n_null_text": col(f"{name}_no_text"),
                "share": try_divide(name, "everything"),
            }
            for name in OUTCOMES
        )
    )


def split_name(
    seed: int = DEFAULT_SEED, shares: Sequence[float] = SPLIT_FRACTIONS
) -> Column:
    """Assign a split deterministically from the review ID, in the given train/validation/test proportions."""
    if len(shares) != 3 or min(shares) < 0 or sum(shares) <= 0:
        raise ValueError(f"expected three non-negative shares, got {shares}")
    train_end, validation_end, total_share = accumulate(shares)
    draw = uniform_draw(col("review_id"), "split", seed) * total_share
    return (
        when(draw < train_end, TRAIN)
        .when(draw < validation_end, VALIDATION)
        .otherwise(TEST)
    )


def with_split(
    corpus: DataFrame,
    seed: int = DEFAULT_SEED,
    shares: Sequence[float] = SPLIT_FRACTIONS,
) -> DataFrame:
    """Add ``split``. The assignment is stable across file layouts and as the corpus grows."""
    return corpus.withColumn("split", split_name(seed, shares))


def in_split(*names: str) -> Column:
    """Return whether a row's ``split`` is one of ``names``."""
    return col("split").isin(*names)


def split_counts() -> list[Column]:
    """Return aggregate expressions for ``train_size``, ``val_size`` and ``test_size``."""
    split_by_alias = {"train_size": TRAIN, "val_size": VALIDATION, "test_size": TEST}
    return [
        count_if(in_split(split)).alias(alias)
        for alias, split in split_by_alias.items()
    ]


def sample_reviews(
    corpus: DataFrame, size: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of ``size`` reviews (all, if fewer), numbered by ``seq_no``.

    The sample consists of the reviews with the lowest random draws. A plain top-k would send ``size``
    rows from every task to a single task. To avoid that, a log2 histogram of the draws is used to find
    a threshold that prefilters the corpus to between ``size`` and about twice as many rows.
    """
    draw = uniform_draw(col("review_id"), "sample", seed)
    magnitude = coalesce(ceil(log2(draw)), lit(-64))
    threshold, cumulative_count = 0, 0
    for threshold, count in sorted(corpus.groupBy(magnitude).count().collect()):
        cumulative_count += count
        if cumulative_count >= size:
            break
    sort_keys = [draw, col("review_id")]
    sample_df = corpus.where(magnitude <= threshold).orderBy(*sort_keys).limit(size)
    position = row_number().over(Window.orderBy(*sort_keys)) - 1
    return sample_df.withColumn("seq_no", position.cast("long"))


def number_by_time(corpus: DataFrame) -> DataFrame:
    """Add ``review_ts`` and ``seq_no``: oldest first, unparseable timestamps last, ties broken by ID."""
    timestamped_df = corpus.withColumn(
        "review_ts", parse_review_timestamp(col("review_time"))
    )
    return number_rows(timestamped_df, [asc_nulls_last("review_ts"), asc("review_id")])
