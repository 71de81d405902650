"""Migrate the result tables to another store and reconcile the target against the source."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)

from starsift import schemas
from starsift.functions.numbers import total
from starsift.jobs import pages
from starsift.jobs.export import RESULT_TABLES, ResultStore
from starsift.jobs.score import start_feed
from starsift.sources.predictions import current_predictions_table, predictions_table
from starsift.sources.tables import read_table, replace_table
from starsift.streaming.runner import AVAILABLE_NOW

STREAMED = "streaming_predictions"
CURRENT = "current_predictions"


def copy_results(source: ResultStore, target: ResultStore) -> None:
    """Overwrite the target's three result tables, sync its predictions tables, and write both report pages.

    Rerun it, including after a failure, to copy rows appended, merged or backfilled since the last run.
    A predictions table created by an external writer is ingested as a file stream.
    """
    spark = target.spark
    for name in RESULT_TABLES:
        target.replace(name, source.read(name))
    streaming_table = predictions_table(
        spark, source.path(STREAMED), source.table_format
    )
    if streaming_table.is_foreign():
        start_feed(
            streaming_table.stream(),
            target.path(STREAMED),
            None,
            AVAILABLE_NOW,
            target.table_format,
        ).awaitTermination()
    else:
        streaming_table.copy_to(target.path(STREAMED), target.table_format)
    current_table = current_predictions_table(
        spark, source.path(CURRENT), source.table_format
    )
    current_table.copy_to(target.path(CURRENT), target.table_format)

    report_pages = {
        "live_page": pages.build_live_page(
            spark, target.path(STREAMED), target.table_format
        ),
        "evaluation_page": pages.build_evaluation_page(
            spark, target.root, target.table_format
        ),
    }
    for name, page in report_pages.items():
        replace_table(page, target.path(name), table_format=target.table_format)


def _read(store: ResultStore, name: str) -> DataFrame:
    return read_table(
        store.spark, store.path(name), schemas.TABLES[name], True, store.table_format
    )


def reconcile_table(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Profile each column of ``target_df``: ``n_rows``, ``n_null``, ``n_distinct`` and, for strings, ``n_chars``.

    ``n_lost`` is the number of ``source_df`` rows missing from ``target_df``, comparing whole rows and
    counting duplicates.
    """
    columns = target_df.columns
    combined = source_df.select(*columns, lit(0).alias("_stored")).union(
        target_df.select(*columns, lit(1).alias("_stored"))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.sum("_stored").alias("_copies"),
        F.sum(1 - 2 * col("_stored")).alias("_missing"),
    )
    target_count = col("_copies")

    def build_stats(name: str, dtype: str) -> dict[str, Column]:
        return {
            "column_name": lit(name),
            "n_rows": total(target_count),
            "n_null": total(when(col(name).isNull(), target_count)),
            "n_distinct": count_distinct(when(target_count > 0, col(name))),
            "n_chars": (
                total(length(name) * target_count)
                if dtype == "string"
                else lit(None).cast("long")
            ),
            "n_lost": total(greatest("_missing", lit(0))),
        }

    column_stats = [
        struct(*(value.alias(key) for key, value in build_stats(*column).items()))
        for column in target_df.dtypes
    ]
    return row_counts.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def reconcile_stores(source: ResultStore, target: ResultStore) -> DataFrame:
    """Run ``reconcile_table`` on the result tables and streaming predictions, as read back from the target."""

    def reconcile(name: str) -> DataFrame:
        stats = reconcile_table(_read(source, name), _read(target, name))
        return stats.select(
            lit(target.table_format.name).alias("store_format"),
            lit(name).alias("table_name"),
            "*",
        )

    return reduce(DataFrame.union, map(reconcile, (*RESULT_TABLES, STREAMED)))
