"""Replay the holdout set of a store's released run, or of a plain folder of tables, to the review topic."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.export import get_released_results
from starsift.operators.messages import encode_holdout
from starsift.operators.replay import find_unpublished_rows
from starsift.sources.predictions import predictions_table
from starsift.sources.tables import PARQUET, TableFormat
from starsift.sources.topics import Topic, open_topic

log = logging.getLogger(__name__)


def publish_holdout(
    spark: SparkSession,
    store: str,
    topic: str | Topic,
    table_format: TableFormat = PARQUET,
) -> bool:
    """Publish one message per holdout row. Return False without publishing if the holdout is missing or empty."""
    holdout = get_released_results(spark, store, table_format).read("test_set")
    if holdout.isEmpty():
        log.warning(
            "the holdout of %s is missing or empty, so nothing is published", store
        )
        return False
    _send(holdout, topic)
    return True


def republish_missing(
    spark: SparkSession,
    store: str,
    predictions_path: str,
    topic: str | Topic,
    table_format: TableFormat = PARQUET,
) -> None:
    """Resume a replay by publishing only the holdout rows that have no stored prediction."""
    holdout = get_released_results(spark, store, table_format).read("test_set")
    predictions = predictions_table(spark, predictions_path, table_format).read()
    _send(find_unpublished_rows(holdout, predictions), topic)


def _send(holdout: DataFrame, topic: str | Topic) -> None:
    open_topic(holdout.sparkSession, topic).publish(
        encode_holdout(holdout), order="seq_no"
    )
