"""Plans that export result tables from the scored corpus."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from starsift.jobs.export import RESULT_TABLES, ResultStore, export_results
from starsift.jobs.stores import copy_results, reconcile_stores
from starsift.operators import records
from starsift.session import scratch_folder, run_concurrently
from starsift.sources.tables import TableFormat, open_table

_TEXT_COLUMNS = {"test_set": "clean_text", "test_predictions": "short_text"}


def _create_result_store(spark: SparkSession) -> ResultStore:
    return ResultStore(spark, scratch_folder(spark, "results"))


def _load_numbered_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.number_test_split(
        open_table(spark, data_dir, "scored_reviews").drop("probability")
    )


def holdout_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full test split to the holdout table with sequence numbers and return the table."""
    return _create_result_store(spark).replace(
        "test_set",
        records.build_holdout_records(_load_numbered_test_split(spark, data_dir)),
    )


def evaluation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the test split predictions used by the evaluation page."""
    predictions_df = records.build_evaluation_records(
        _load_numbered_test_split(spark, data_dir)
    )
    return _create_result_store(spark).replace("test_predictions", predictions_df)


def metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the single-row table of accuracies and split sizes."""
    metrics_df = records.build_metrics_record(
        open_table(spark, data_dir, "scored_reviews")
    )
    return _create_result_store(spark).replace("model_metrics", metrics_df)


def replace_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite copies of the existing result tables twice and return before/after statistics per table."""
    store = _create_result_store(spark)
    rows_before = {}
    for table_name in RESULT_TABLES:
        open_table(spark, data_dir, table_name).write.parquet(store.path(table_name))
        rows_before[table_name] = store.read(table_name).count()

    scored_df = open_table(spark, data_dir, "scored_reviews")
    export_results(scored_df, store)
    export_results(scored_df, store)

    def compute_table_stats(table_name: str) -> DataFrame:
        text_column = _TEXT_COLUMNS.get(table_name)
        null_long = lit(None).cast("long")
        return store.read(table_name).agg(
            lit(table_name).alias("table_name"),
            lit(rows_before[table_name]).cast("long").alias("rows_before"),
            count("*").alias("rows_after"),
            (F.max("seq_no") if text_column else null_long).alias("max_seq_no"),
            (F.sum(length(text_column)) if text_column else null_long).alias(
                "text_chars"
            ),
        )

    return reduce(DataFrame.union, map(compute_table_stats, RESULT_TABLES))


def switch_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four result tables to JSON and ORC stores and reconcile each column against the source."""
    source = ResultStore(spark, data_dir)

    def copy_and_reconcile(format_name: str) -> DataFrame:
        target = ResultStore(
            spark,
            scratch_folder(spark, f"{format_name}-store"),
            TableFormat(format_name),
        )
        copy_results(source, target)
        return reconcile_stores(source, target)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, copy_and_reconcile, ("json", "orc"), at_once=2),
    )
