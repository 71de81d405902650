"""Parallel reader for large, correctly quoted CSV files with multi-line records.

A line ends a record if and only if the cumulative quote count of the file is even at that point. A first
pass counts the lines with an odd number of quotes in each byte range, and a prefix sum over the ranges
tells each task whether it starts inside a quoted field. Tasks then concatenate their own lines in order,
without a sort. Only the fragments of records that cross a range boundary are shuffled for reassembly.
"""

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    format_string,
    raise_error,
    sort_array,
    struct,
    xxhash64,
)

from starsift.functions.csv import has_odd_quotes

_MAX_FRAGMENTS_PER_GROUP = 1000


def _read_lines_in_fixed_ranges(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read the files as lines, each tagged with its byte range.

    Spark sizes ranges by the number of cores currently available, and a scan reads that setting from the
    session that created it. This scan uses a cloned session with the value pinned to keep ranges stable.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    pinned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    pinned_session.conf.set(
        conf_key,
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
    )
    return pinned_session.read.text(files, lineSep="\n").select(
        "_metadata.file_name",
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("_metadata.file_block_length").alias("length"),
        col("value").alias("line"),
    )


def _assemble_records_within_ranges(lines_df: DataFrame) -> DataFrame:
    """Assemble the ``raw`` records in each range. Fragments of records that cross a boundary have a non-null ``cut``.

    ``cut`` is the file's running count of odd-quote lines at the line that opens the record's quoted field,
    so all fragments of a record share the same value.
    """

    def iter_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        for (*range_key, odd_count), range_rows in groupby(rows, lambda row: row[:-1]):
            buffer = []
            fragment_key = odd_count if odd_count % 2 else None
            for row in range_rows:
                buffer.append(row[-1])
                odd_count += row[-1].count(b'"') % 2
                if odd_count % 2 == 0:
                    yield *range_key, fragment_key, b"\n".join(buffer)
                    buffer, fragment_key = [], None
            if buffer:
                yield *range_key, odd_count, b"\n".join(buffer)

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = iter_fragments(batches)
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        while chunk := list(islice(fragments, _MAX_FRAGMENTS_PER_GROUP)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk), types)),
                ["file_name", "file", "start", "cut", "raw"],
            )

    input_df = lines_df.select(
        "file_name", "file", "start", "odd_before", col("line").cast("binary")
    )
    assembled_df = input_df.mapInArrow(
        assemble_batches,
        "file_name string, file long, start long, cut long, raw binary",
    )
    return assembled_df.withColumn("raw", col("raw").cast("string"))


def read_records_by_range(spark: SparkSession, files: list[str]) -> DataFrame:
    """Return ``file_name`` and ``raw`` text for each record of well-formed files, including headers and blank lines."""
    lines_df = _read_lines_in_fixed_ranges(spark, files)
    range_keys = ["file", "start", "length"]
    counts_df = lines_df.groupBy(*range_keys).agg(
        count_if(has_odd_quotes(col("line"))).alias("odd")
    )
    odd_after = F.sum("odd").over(Window.partitionBy("file").orderBy("start"))
    ranges_df = counts_df.select(
        *range_keys,
        (odd_after - col("odd")).alias("odd_before"),
        odd_after.alias("odd_after"),
    )

    # Safe to collect: five numbers per scan task is less than the driver already holds for each task.
    ranges_df = spark.createDataFrame(ranges_df.toArrow())
    joined_df = lines_df.join(broadcast(ranges_df), range_keys, "left")
    file_changed_error = raise_error(
        format_string("%s changed while it was read", "file_name")
    ).cast("long")
    complete_df = _assemble_records_within_ranges(
        joined_df.withColumn("odd_before", coalesce("odd_before", file_changed_error))
    ).where("cut IS NULL")

    boundary_lines_df = lines_df.join(
        broadcast(ranges_df.where("odd_before % 2 = 1 OR odd_after % 2 = 1")),
        range_keys,
    )
    sorted_fragments = sort_array(collect_list(struct("start", "raw")))["raw"]
    grouped_fragments = (
        _assemble_records_within_ranges(boundary_lines_df)
        .where("cut IS NOT NULL")
        .groupBy("file_name", "file", "cut")
    )
    reassembled_df = grouped_fragments.agg(
        array_join(sorted_fragments, "\n").alias("raw")
    )
    return complete_df.select("file_name", "raw").union(
        reassembled_df.select("file_name", "raw")
    )
