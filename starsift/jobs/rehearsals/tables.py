"""Simulate compaction, log retention, backfill and migration of the predictions tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, when

from starsift import schemas
from starsift.frames import create_local_df
from starsift.functions.labels import CLASS_NAMES
from starsift.functions.numbers import total
from starsift.jobs.export import ResultStore
from starsift.jobs.rehearsals.arrivals import StagedFileSource
from starsift.jobs.score import (
    backfill,
    compact_predictions,
    retire_batches,
    start_feed,
)
from starsift.jobs.stores import CURRENT, STREAMED, copy_results
from starsift.operators.replay import count_row_occurrences
from starsift.sources.predictions import open_predictions, predictions_table
from starsift.sources.tables import TableFormat, read_table
from starsift.streaming.followers import ConsumerRegistry
from starsift.streaming.runner import AVAILABLE_NOW, append_to_table
from starsift.streaming.views import CurrentPredictions

_SHARED_TABLES = {"log": STREAMED, "current": CURRENT}
_EXTERNAL_READ_SCHEMA = (
    "table_name string, stage string, n_rows bigint, n_keys bigint, negatif bigint, neutre bigint, "
    "positif bigint, text_chars bigint, n_differing bigint"
)


def simulate_compaction(
    predictions: DataFrame, folder: str, batches: int = 12
) -> DataFrame:
    """Append predictions in batches with a downstream consumer, compacting midway and at the end.

    Returns each distinct row with its counts in the final table (``n_stored``) and the consumer's output
    (``n_followed``), plus the number of data files written by the appends and remaining after compaction.
    """
    spark = predictions.sparkSession
    source = StagedFileSource(
        predictions, ["stored_at", "seq_no"], f"{folder}/arrivals", batches
    )
    table_path = f"{folder}/streaming_predictions"
    consumer_path = f"{folder}/followed"
    table = predictions_table(spark, table_path)
    appended_files = set()

    def append_batches(n_batches: int | None = None) -> None:
        existing_files = set(table.read().inputFiles())
        source.deliver(n_batches)
        start_feed(
            source.stream(), table_path, interval=AVAILABLE_NOW
        ).awaitTermination()
        appended_files.update(set(table.read().inputFiles()) - existing_files)

    def run_consumer() -> None:
        append_to_table(table.stream(), consumer_path, AVAILABLE_NOW).awaitTermination()

    append_batches(batches // 4)
    run_consumer()
    append_batches(batches // 4)
    compact_predictions(spark, table_path)
    append_batches()
    compact_predictions(spark, table_path)
    run_consumer()

    stored = table.read()
    consumed = read_table(spark, consumer_path, schemas.STREAMING_PREDICTIONS)
    file_counts = {
        "files_written": len(appended_files),
        "files_left": len(stored.inputFiles()),
    }
    row_counts = count_row_occurrences(
        predictions.columns, n_stored=stored, n_followed=consumed
    )
    return row_counts.withColumns(
        {name: lit(count).cast("long") for name, count in file_counts.items()}
    )


def simulate_log_retention(
    predictions: DataFrame, folder: str, batches: int = 4
) -> DataFrame:
    """Append predictions and retire their batches, with one lagging consumer and one that starts late.

    Returns each distinct row with its counts in the table (``n_stored``) and the two consumers' outputs
    (``n_followed``, ``n_followed_late``), plus the number of batches remaining in the log.
    """
    spark = predictions.sparkSession
    source = StagedFileSource(
        predictions, ["stored_at", "seq_no"], f"{folder}/arrivals", batches
    )
    table = predictions_table(spark, f"{folder}/streaming_predictions")

    def append_batches(n_batches: int | None = None) -> None:
        source.deliver(n_batches)
        start_feed(
            source.stream(), table.folder.path, interval=AVAILABLE_NOW
        ).awaitTermination()
        retire_batches(spark, table.folder.path)

    def run_consumer(name: str) -> DataFrame:
        output_path = f"{folder}/{name}"
        append_to_table(
            ConsumerRegistry(table).stream_for(output_path), output_path, AVAILABLE_NOW
        ).awaitTermination()
        retire_batches(spark, table.folder.path)
        return read_table(spark, output_path, schemas.STREAMING_PREDICTIONS)

    append_batches(batches // 2)
    run_consumer("early")
    append_batches()
    consumer_outputs = {
        "n_followed": run_consumer("early"),
        "n_followed_late": run_consumer("late"),
    }
    n_remaining_batches = table.log.read().select("batch_no").distinct().count()
    row_counts = count_row_occurrences(
        predictions.columns, n_stored=table.read(), **consumer_outputs
    )
    return row_counts.withColumn("batches_left", lit(n_remaining_batches).cast("long"))


def _get_external_read_stats(
    spark: SparkSession, path: str, table_format: TableFormat
) -> tuple:
    """Return statistics for a plain ``spark.read`` of the table, and how many rows differ from the internal reader's."""
    internal_df = open_predictions(spark, path, table_format).read()
    try:
        external_df = spark.read.format(table_format.name).load(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        external_df = internal_df.limit(0)
    external_count = col("theirs")
    return (
        count_row_occurrences(internal_df.columns, ours=internal_df, theirs=external_df)
        .agg(
            total(external_count),
            count_distinct(when(external_count > 0, col("seq_no"))),
            *(
                total(when(col("predicted_sentiment") == name, external_count))
                for name in CLASS_NAMES
            ),
            total(length("short_text") * external_count),
            total(F.abs(external_count - col("ours"))),
        )
        .first()
    )


def simulate_external_reads(
    predictions: DataFrame, model_path: str, folder: str, batches: int = 6
) -> DataFrame:
    """Stream predictions into both tables, backfill and compact them, and migrate them to an ORC store.

    After each stage, both tables are read by path and format alone, as an external application would.
    """
    spark, snapshots = predictions.sparkSession, []
    source_store = ResultStore(spark, f"{folder}/home")
    target_store = ResultStore(spark, f"{folder}/moved", TableFormat("orc"))

    def record_snapshot(stage: str, store: ResultStore) -> None:
        for label, name in _SHARED_TABLES.items():
            snapshots.append(
                (
                    label,
                    stage,
                    *_get_external_read_stats(
                        spark, store.path(name), store.table_format
                    ),
                )
            )

    source = StagedFileSource(
        predictions, ["stored_at", "seq_no"], f"{folder}/arrivals", batches
    )
    source.deliver()
    append_query = start_feed(
        source.stream(), source_store.path(STREAMED), interval=AVAILABLE_NOW
    )
    CurrentPredictions(spark, source_store.path(CURRENT)).start(
        source.stream(), AVAILABLE_NOW
    ).awaitTermination()
    append_query.awaitTermination()
    record_snapshot("streamed", source_store)
    for name in _SHARED_TABLES.values():
        backfill(spark, source_store.path(name), model_path)
    record_snapshot("backfilled", source_store)
    for name in _SHARED_TABLES.values():
        compact_predictions(spark, source_store.path(name))
    record_snapshot("compacted", source_store)
    copy_results(source_store, target_store)
    record_snapshot("moved", target_store)
    return create_local_df(spark, snapshots, _EXTERNAL_READ_SCHEMA)
