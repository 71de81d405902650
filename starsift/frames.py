"""Helpers for creating, casting and repartitioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

_MIN_ROWS_PER_TASK = 4_000
_SUFFICIENT_SPLITS_PER_CORE = 4


@cache
def _parse_column_types(schema: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer can prune joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in _parse_column_types(schema).items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows held on the driver, such as model weights.

    The rows are transferred via Arrow, so reading the DataFrame needs no Python workers.
    """
    columns = [pa.array(values) for values in zip(*rows)]
    if not columns:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(columns, list(_parse_column_types(schema))), schema
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to the schema's types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in _parse_column_types(schema).items()
        )
    )


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before expensive per-row work.

    The split count can hide skew, because an entire Parquet row group goes to a single split. This
    counts the rows per partition instead, and shuffles only if that at least halves the largest task.
    Large tables already have enough splits and are returned without counting.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > _SUFFICIENT_SPLITS_PER_CORE * cores:
        return df
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    num_tasks = min(cores, sum(row_counts) // _MIN_ROWS_PER_TASK)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks and max(row_counts) >= 2 * sum(row_counts) / num_tasks
        else df
    )
