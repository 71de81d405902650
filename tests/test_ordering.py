from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    floor,
    spark_partition_id,
    when,
)

from starsift.operators import ordering, replay, trends
from starsift.session import settings
from tests.helpers import make_df, records, to_sorted_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_contiguous_across_partitions_with_skewed_key(
    spark, partitions
):
    day = when(col("id") % 3 == 0, 50).when(col("id") % 11 != 0, col("id") * 7919 % 100)
    df = spark.range(5000).withColumn("day", day).repartition(partitions)
    with settings(spark, NO_COALESCE_CONFIG):
        numbered = records(ordering.number_rows(df, [asc_nulls_last("day"), asc("id")]))
    numbered.sort(key=lambda row: (row["day"] is None, row["day"], row["id"]))
    assert [row["seq_no"] for row in numbered] == list(range(5000))


def test_skewed_key_is_split_across_range_partitions(spark):
    df = spark.range(9000).withColumn(
        "day", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, NO_COALESCE_CONFIG):
        numbered = ordering.number_rows(df, [col("day"), col("id")])
        partition_sizes = numbered.groupBy(spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 9000 / 4


def test_running_totals_accumulate_across_blocks(spark):
    steps = [0, 1, 9, 10, 11, 55, 56, 990]
    df = make_df(spark, [(step, step + 1) for step in steps], "step int, n bigint")
    running_totals = ordering.with_running_totals(
        df, "step", floor(col("step") / 10), {"so_far": "n"}
    )
    assert [row[-1] for row in to_sorted_tuples(running_totals)] == list(
        accumulate(step + 1 for step in steps)
    )


def test_first_per_key_takes_unaggregated_columns_from_same_row(spark):
    df = make_df(
        spark,
        [
            (1, None, "late", 1),
            (1, 5, None, 2),
            (1, 6, "other", 4),
            (2, None, "only", 8),
        ],
        "key int, rank int, note string, n bigint",
    )
    deduplicated = ordering.first_per_key(
        df, ["key"], ordering.nulls_last_keys("rank"), {"n": F.sum}
    )
    assert to_sorted_tuples(deduplicated) == [(1, 5, None, 7), (2, None, "only", 8)]


@pytest.mark.parametrize("width", [1, 100, 65_536])
def test_moving_average_spans_block_boundaries(spark, width):
    points = [
        (boundary + offset, offset % 3)
        for boundary in (-65_536, 0, 65_536, 131_072)
        for offset in range(-120, 120, 7)
    ]
    df = make_df(spark, points + points[:30], "seq_no bigint, sentiment_value int")
    for seq_no, n_rows, mean in to_sorted_tuples(
        trends.compute_moving_average(df, width)
    ):
        window = [
            value for n, value in points + points[:30] if seq_no - width < n <= seq_no
        ]
        assert (n_rows, mean) == (len(window), pytest.approx(sum(window) / len(window)))


def test_finds_sequence_gaps_across_orders_of_magnitude(spark):
    seq_nos = sorted(
        {2**bits + offset for bits in range(0, 63, 4) for offset in (-1, 0, 2)}
    )
    gaps = replay.find_sequence_gaps(make_df(spark, zip(seq_nos * 2), "seq_no bigint"))
    assert to_sorted_tuples(gaps) == [
        (a + 1, b - 1, b - a - 1) for a, b in zip(seq_nos, seq_nos[1:]) if b - a > 1
    ]
