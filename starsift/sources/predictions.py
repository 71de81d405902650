"""The two output tables for streaming predictions."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from starsift import schemas
from starsift.operators.ordering import descending_key, nulls_last_keys
from starsift.sources.batches import BatchTable
from starsift.sources.tables import PARQUET, TableFormat
from starsift.sources.upserts import KeyedTable


def predictions_table(
    spark: SparkSession, path: str, table_format: TableFormat = PARQUET
) -> BatchTable:
    """Return the table of all streaming predictions, including duplicates."""
    return BatchTable(spark, path, schemas.SCORED_MESSAGES, table_format)


def current_predictions_table(
    spark: SparkSession, path: str, table_format: TableFormat = PARQUET
) -> KeyedTable:
    """Return the upsert table with the latest prediction by ``stored_at`` and a version count for each ``seq_no``."""
    tiebreakers = nulls_last_keys(
        "sentiment_value", "predicted_sentiment", "short_text", "score"
    )
    sort_keys = [descending_key(unix_micros("stored_at")), *tiebreakers]
    return KeyedTable(
        spark,
        path,
        schemas.CURRENT_PREDICTIONS,
        "seq_no",
        sort_keys,
        {"n_versions": F.sum},
        table_format,
    )


def open_predictions(
    spark: SparkSession, path: str, table_format: TableFormat = PARQUET
) -> BatchTable | KeyedTable:
    """Open the predictions table at ``path``, detecting its type from the partition layout."""
    keyed_table = current_predictions_table(spark, path, table_format)
    return (
        keyed_table
        if keyed_table.has_partitions()
        else predictions_table(spark, path, table_format)
    )
