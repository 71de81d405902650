"""Helpers for starting streaming queries.

Each query keeps its checkpoint in ``_checkpoint`` inside its output directory. Outputs are named by batch
number, and numbering restarts with a new checkpoint, so the two must be kept or deleted together.

``interval`` is the trigger interval. ``AVAILABLE_NOW`` processes all available data and then stops.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.frames import create_empty_df
from starsift.session import settings
from starsift.sources.folders import Folder
from starsift.sources.tables import PARQUET, TableFormat

DEFAULT_TRIGGER_INTERVAL = "5 seconds"
AVAILABLE_NOW = None

BatchHandler = Callable[[DataFrame, int], None]

_CHECKPOINT_SUBDIR = "_checkpoint"


def _start(
    writer: DataStreamWriter, output_dir: Folder, interval: str | None
) -> StreamingQuery:
    checkpoint_dir = output_dir / _CHECKPOINT_SUBDIR
    if not checkpoint_dir.exists() and output_dir.names():
        raise FileExistsError(
            f"{output_dir.path} is not empty, but holds no progress to resume from"
        )
    trigger = (
        {"availableNow": True}
        if interval is AVAILABLE_NOW
        else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def append_to_table(
    stream_df: DataFrame,
    table_path: str,
    interval: str | None,
    table_format: TableFormat = PARQUET,
) -> StreamingQuery:
    """Append every row to a table exactly once, using Spark's built-in file sink."""
    writer = table_format.applied(stream_df.writeStream).option("path", table_path)
    return _start(writer, Folder(stream_df.sparkSession, table_path), interval)


def for_each_batch(
    stream_df: DataFrame, handler: BatchHandler, output_path: str, interval: str | None
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_no)`` for each micro-batch, which is not yet evaluated and may be empty.

    After a restart, the last batch may be replayed with the same batch number and rows.
    """
    writer = stream_df.writeStream.foreachBatch(handler)
    return _start(writer, Folder(stream_df.sparkSession, output_path), interval)


def for_each_result(
    aggregated_df: DataFrame,
    output_mode: str,
    handler: BatchHandler,
    output_path: str,
    interval: str | None,
    state_partitions: int = 2,
) -> StreamingQuery:
    """Call ``handler`` with the changed (``update``) or all (``complete``) rows of a streaming aggregation.

    ``handler`` must evaluate its DataFrame exactly once, because that is what updates the state store.
    Each state partition writes files in every batch, so use few partitions for small state such as time
    windows.
    """
    spark = aggregated_df.sparkSession
    writer = aggregated_df.writeStream.outputMode(output_mode).foreachBatch(handler)
    with settings(spark, {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return _start(writer, Folder(spark, output_path), interval)


def get_processed_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the ``path`` of each source file committed by the query at ``output_path``, which must have one source."""
    checkpoint_dir = Folder(spark, output_path) / _CHECKPOINT_SUBDIR
    committed_batches = [
        int(name) for name in (checkpoint_dir / "commits").names() if name.isdigit()
    ]
    if not committed_batches:
        return create_empty_df(spark, "path string")
    log_offset = json.loads(
        (checkpoint_dir / f"offsets/{max(committed_batches)}")
        .read_text()
        .splitlines()[-1]
    )["logOffset"]

    # Spark writes one source log file per batch, and periodically compacts all earlier entries into a .compact file.
    source_log_dir = checkpoint_dir / "sources/0"
    log_files = {
        int(name.partition(".")[0]): name for name in source_log_dir.data_names()
    }
    last_compaction = max(
        (batch_no for batch_no, name in log_files.items() if name.endswith(".compact")),
        default=0,
    )
    paths = [
        (source_log_dir / name).path
        for batch_no, name in log_files.items()
        if batch_no >= last_compaction
    ]
    return (
        spark.read.json(paths, "path string, batchId bigint")
        .where(f"batchId <= {log_offset}")
        .select("path")
    )


def get_stream_id(spark: SparkSession) -> str:
    """Return the streaming query ID, which is stable across restarts. Only valid inside a batch handler."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")
