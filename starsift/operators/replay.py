"""Validate the stream's output table after a replay of the holdout set."""

from functools import reduce

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lead, lit, shiftright, when

from starsift.functions.numbers import total
from starsift.functions.rows import explode_to_rows
from starsift.functions.text import or_empty, truncate_text
from starsift.operators.records import STREAM_TEXT_LENGTH

# Gap detection partitions sequence numbers by ``seq_no >> 16``, then ``seq_no >> 32``, and so on.
_LEVEL_BITS = (16, 32, 48, 63)


def find_unpublished_rows(
    holdout_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return the holdout rows that have no stored prediction.

    Predictions with a null score come from malformed messages and are ignored.
    """
    published_df = (
        predictions_df.where(col("score").isNotNull()).select("seq_no").distinct()
    )
    return holdout_df.join(published_df, "seq_no", "left_anti")


def reconcile(
    holdout_df: DataFrame, test_predictions_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Count stored rows, text mismatches and class mismatches per sequence number.

    Malformed messages all have ``seq_no`` 0, so a join on that key would be skewed. Instead, stored
    and expected values are unioned and counted by ``seq_no`` and value, and the counts are then
    summed by ``seq_no``. Both steps use partial aggregation before the shuffle.
    """
    stored_df = predictions_df.select(
        "seq_no",
        explode_to_rows(
            [
                {
                    "is_text": True,
                    "value": or_empty(col("short_text")),
                    "expected": False,
                },
                {
                    "is_text": False,
                    "value": col("predicted_sentiment"),
                    "expected": False,
                },
            ]
        ),
    )
    expected_text = truncate_text(col("clean_text"), STREAM_TEXT_LENGTH)
    expected_texts_df = holdout_df.select("seq_no", lit(True), expected_text, lit(True))
    expected_classes_df = test_predictions_df.where(
        col("predicted_label").isNotNull()
    ).select("seq_no", lit(False), "predicted_label", lit(True))
    is_text = col("is_text")
    is_expected = col("expected")
    n_stored = col("n_stored")
    value_counts_df = (
        stored_df.union(expected_texts_df)
        .union(expected_classes_df)
        .groupBy("seq_no", "is_text", "value")
        .agg(count_if(~is_expected).alias("n"), bool_or(is_expected).alias("expected"))
    )

    def count_mismatches(condition):
        return when(
            bool_or(condition & is_expected),
            total(when(condition & ~is_expected, col("n"))),
        )

    seq_counts_df = value_counts_df.groupBy("seq_no").agg(
        total(when(is_text, col("n"))).alias("n_stored"),
        count_mismatches(is_text).alias("n_other_text"),
        count_mismatches(~is_text).alias("n_other_class"),
    )
    in_holdout = col("n_other_text").isNotNull()
    status = (
        when(~in_holdout, "unexpected")
        .when(n_stored == 0, "missing")
        .when(n_stored == 1, "once")
        .otherwise("repeated")
    )
    return seq_counts_df.where(in_holdout | (n_stored > 0)).select(
        "seq_no", status.alias("status"), "n_stored", "n_other_text", "n_other_class"
    )


def find_sequence_gaps(predictions_df: DataFrame) -> DataFrame:
    """Return the ranges of missing values between the minimum and maximum non-negative ``seq_no``.

    Each level finds the gaps between adjacent ranges in a block, then merges the block into one range
    for the next level. No window partition exceeds 65,536 rows, however dense or sparse the values are.
    """
    seq_nos_df = predictions_df.where(col("seq_no") >= 0).select("seq_no").distinct()
    ranges_df = seq_nos_df.select(
        col("seq_no").alias("low"), col("seq_no").alias("high")
    )
    boundary_dfs = []
    for bits in _LEVEL_BITS:
        blocks_df = ranges_df.withColumn("block", shiftright("low", bits)).repartition(
            "block"
        )
        next_low = lead("low").over(Window.partitionBy("block").orderBy("low"))
        boundary_dfs.append(blocks_df.select("high", next_low.alias("following")))
        ranges_df = blocks_df.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    n_missing = col("following") - col("high") - 1
    return (
        reduce(DataFrame.union, boundary_dfs)
        .where(n_missing > 0)
        .select(
            (col("high") + 1).alias("first_missing"),
            (col("following") - 1).alias("last_missing"),
            n_missing.alias("n_missing"),
        )
    )


def count_row_occurrences(columns: Collection[str], **tables: DataFrame) -> DataFrame:
    """Count each distinct combination of ``columns``, with one count column named after each table."""
    tagged_dfs = (
        df.select(*columns, lit(name).alias("_table")) for name, df in tables.items()
    )
    count_cols = (count_if(col("_table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*columns).agg(*count_cols)
