"""Helpers for running Python UDFs over Arrow batches in size-bounded blocks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * BLOCK_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size unless already configured. Call from entry points, never from operators.

    Each batch is copied several times off-heap and in Python, and neither releases that memory. At
    the 64 MB default, this adds up to a few hundred megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def blocks(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges whose total size, excluding the last item, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    block_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return list(pairwise([*block_starts.tolist(), len(sizes)]))


def get_block_ranges(texts: pa.Array) -> list[tuple[int, int]]:
    """Return index ranges that each cover about ``BLOCK_BYTES`` of text."""
    return blocks(pc.binary_length(texts).fill_null(0).to_numpy() + 1, BLOCK_BYTES)


def apply_row_udf(
    func: Callable, return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(text, *extra_cols)`` to each row and return a column of type ``return_type``.

    Only one block of a batch is converted to Python objects at a time. The UDF is deterministic, but is
    marked nondeterministic so that Spark evaluates it once however often the column is referenced.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, stop in get_block_ranges(columns[0]):
                arguments = (column[start:stop].to_pylist() for column in columns)
                yield pa.array(list(map(func, *arguments)), arrow_type)

    apply.__name__ = getattr(func, "func", func).__name__
    arguments = struct(
        *(column.alias(f"argument{n}") for n, column in enumerate((text, *extra_cols)))
    )
    return arrow_udf(apply, spark_type).asNondeterministic()(arguments)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
