"""Ranking, row numbering and running totals that avoid a single-partition sort of the full table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from starsift.frames import create_local_df
from starsift.session import checkpoint_dataframe

# Maps column names to aggregate functions, such as ``{"n_versions": F.sum}``.
Aggregations = Mapping[str, Callable[[str], Column]]


def top_rows(
    df: DataFrame, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_col``.

    Each task applies the limit locally, and the unpartitioned window sees at most ``limit`` rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes a limit of up to 1,000 below the shuffle, so very large groups are safe.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit)


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add ``seq_no``, a contiguous zero-based row number ordered by ``order_by``.

    Rows are range-partitioned, and each partition offsets its local positions by the row count of
    the preceding partitions. Range bounds are sampled, so the sorted rows are checkpointed before
    they are counted. End ``order_by`` with a unique key, which also prevents skew on frequent values.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_position")).collect()
    )

    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_position
        preceding_rows += row_count
    offsets_df = create_local_df(
        df.sparkSession, offsets.items(), "_range int, _shift bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_range")
    return joined_df.select(
        *df.columns, (col("_position") + col("_shift")).alias("seq_no")
    )


def with_running_totals(
    df: DataFrame, order_col: str, block: Column, totals: dict[str, str]
) -> DataFrame:
    """Add cumulative sums, where ``totals`` maps each output column to the column to sum.

    ``block`` must partition ``order_col`` into contiguous ranges, such as days for per-minute data.
    Rows are summed within their block, so the global window sees only one row per block.
    """
    blocked_df = df.withColumn("_block", block)
    preceding_blocks_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets_df = (
        blocked_df.groupBy("_block")
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {name: F.sum(name).over(preceding_blocks_window) for name in totals}
        )
    )
    block_window = Window.partitionBy("_block").orderBy(order_col)
    running_totals = {
        name: coalesce(col(name), lit(0)) + F.sum(column).over(block_window)
        for name, column in totals.items()
    }
    return (
        blocked_df.join(block_offsets_df, "_block")
        .withColumns(running_totals)
        .drop("_block")
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggs: Aggregations | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ascending ``order_by`` order.

    Columns in ``aggs`` are aggregated over all rows of the key. Using an aggregate instead of a
    window allows partial aggregation to reduce hot keys before the shuffle.
    """
    aggs = aggs or {}
    value_cols = [column for column in df.columns if column not in (*keys, *aggs)]
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    deduped_df = df.groupBy(*keys).agg(
        first_row, *(agg_fn(column).alias(column) for column, agg_fn in aggs.items())
    )
    return deduped_df.select(*keys, "_first.*", *aggs).select(*df.columns)


def descending_key(column: Column | str) -> Column:
    """Return a descending integer sort key for ``first_per_key``. Unlike negation, it cannot overflow."""
    return bitwise_not(column)


def nulls_last_keys(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for ``first_per_key``."""
    return [
        sort_key
        for column in columns
        for sort_key in (col(column).isNull(), col(column))
    ]
