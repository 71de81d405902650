"""Reports on stored predictions, and the live and evaluation pages built from them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    row_number,
    when,
)

from starsift.frames import conform_to_schema
from starsift.functions.labels import class_counts
from starsift.functions.numbers import format_percent, rounded_share
from starsift.functions.rows import explode_to_rows
from starsift.functions.text import or_empty, truncate_text
from starsift.operators.ordering import top_rows

LIVE_PAGE_SCHEMA = "panel string, row_no int, name string, seq_no bigint, amount bigint, preview string"
EVALUATION_PAGE_SCHEMA = (
    "panel string, row_no int, name string, amount bigint, shown string"
)

SERIES_LENGTH = 100
FEED_LENGTH = 10
PREVIEW_LENGTH = 80
TOP_PRODUCTS = 10

# Title and emoji for each class, in display order.
CLASS_TITLES = {"positif": "Positif", "neutre": "Neutre", "negatif": "Négatif"}
CLASS_EMOJIS = {"positif": "😊", "neutre": "😐", "negatif": "😠"}

LATEST_COLUMNS = ("seq_no", "sentiment_value", "predicted_sentiment", "short_text")


def filter_predictions(
    predictions: DataFrame, field: str, value: Any, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` where ``field`` equals ``value``. The filter and projection are pushed down."""
    return predictions.where(col(field) == lit(value)).select(
        *(columns or predictions.columns)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    count_dfs = (
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def counters(sentiment_col: str = "predicted_sentiment") -> list[Column]:
    """Return aggregates for ``total`` and each class count. Unknown classes count only toward the total."""
    return [count("*").alias("total"), *class_counts(col(sentiment_col))]


def count_sentiments(predictions: DataFrame) -> DataFrame:
    """Aggregate batch or streaming predictions into one row of total and per-class counts."""
    return predictions.agg(*counters())


def latest_predictions(predictions: DataFrame, limit: int = SERIES_LENGTH) -> DataFrame:
    """Return the predictions with the highest sequence numbers, ranked in ``row_no``."""
    order_by = [
        desc("seq_no"),
        *(asc_nulls_last(column) for column in LATEST_COLUMNS[1:]),
    ]
    return top_rows(predictions.select(*LATEST_COLUMNS), order_by, limit, "row_no")


def _chart_position() -> Column:
    return row_number().over(Window.orderBy(desc("row_no")))


def _feed_label() -> Column:
    predicted_sentiment = or_empty(col("predicted_sentiment"))
    emoji_cases = [
        when(predicted_sentiment == sentiment, emoji)
        for sentiment, emoji in CLASS_EMOJIS.items()
    ]
    return concat_ws(
        " ", coalesce(*emoji_cases, lit(CLASS_EMOJIS["negatif"])), predicted_sentiment
    )


def _preview() -> Column:
    return concat(truncate_text(col("short_text"), PREVIEW_LENGTH), lit("..."))


def build_sentiment_series(
    predictions: DataFrame, limit: int = SERIES_LENGTH
) -> DataFrame:
    """Build the live chart series: the class indexes of the latest predictions, numbered oldest first."""
    latest_df = latest_predictions(predictions, limit)
    return latest_df.select(
        _chart_position().alias("row_no"), "seq_no", "sentiment_value"
    )


def build_recent_feed(predictions: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Format the latest predictions for display with an emoji, class name and text preview."""
    return latest_predictions(predictions, limit).select(
        "row_no",
        "seq_no",
        _feed_label().alias("sentiment"),
        _preview().alias("preview"),
    )


def live_page(counts_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Build the live page from the results of ``count_sentiments`` and ``latest_predictions``.

    The output has one row per entry in the ``counters``, ``series`` and ``feed`` panels.
    """
    counter_rows_df = counts_df.select(
        explode_to_rows(
            {"panel": "counters", "row_no": row_no, "name": name, "amount": col(name)}
            for row_no, name in enumerate(counts_df.columns, 1)
        )
    )
    # The feed is the newest subset of the series, so both panels share one scan.
    positioned_df = latest_df.withColumn("position", _chart_position())
    series_row = {
        "panel": "series",
        "row_no": col("position"),
        "amount": col("sentiment_value"),
    }
    feed_row = {
        "panel": "feed",
        "row_no": col("row_no"),
        "name": _feed_label(),
        "preview": _preview(),
    }
    latest_rows_df = positioned_df.select(
        "seq_no", explode_to_rows([series_row, feed_row])
    ).where((col("panel") == "series") | (col("row_no") <= FEED_LENGTH))
    return _build_page([counter_rows_df, latest_rows_df], LIVE_PAGE_SCHEMA)


def _aggregate_test_totals(test_predictions_df: DataFrame) -> DataFrame:
    return test_predictions_df.agg(
        *counters("predicted_label"), count_if("correct").alias("n_correct")
    )


def _formatted_accuracy() -> Column:
    return format_percent(rounded_share(col("n_correct"), col("total")))


def sentiment_distribution(test_predictions_df: DataFrame) -> DataFrame:
    """Count predictions per class, including zero counts. Empty input yields no rows."""
    totals_df = _aggregate_test_totals(test_predictions_df).where(col("total") > 0)
    return totals_df.select(
        explode_to_rows(
            {"sentiment": title, "n_reviews": col(name)}
            for name, title in CLASS_TITLES.items()
        )
    )


def compute_stored_accuracy(test_predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy from the stored ``correct`` flags. Empty input yields no rows."""
    totals_df = _aggregate_test_totals(test_predictions_df).where(col("total") > 0)
    return totals_df.select(
        "n_correct", "total", _formatted_accuracy().alias("accuracy")
    )


def count_by_product(test_predictions_df: DataFrame) -> DataFrame:
    """Count the total, per-class and correct predictions for each product."""
    return test_predictions_df.groupBy("product_id").agg(
        count("*").alias("n_reviews"),
        *class_counts(col("predicted_label")),
        count_if("correct").alias("n_correct"),
    )


def top_products(
    test_predictions_df: DataFrame, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the products with the most predictions, regardless of sentiment."""
    counts_df = count_by_product(test_predictions_df).select("product_id", "n_reviews")
    return top_rows(
        counts_df, [desc("n_reviews"), asc_nulls_last("product_id")], limit, "row_no"
    )


def summarize_metrics(model_metrics_df: DataFrame) -> DataFrame:
    """Return the stored metrics row, if any, with accuracies formatted as percentages."""
    accuracy_cols = (
        format_percent(col(name)).alias(name)
        for name in ("val_accuracy", "test_accuracy")
    )
    return model_metrics_df.orderBy("model").limit(1).select(*accuracy_cols, "model")


def evaluation_page(
    test_predictions_df: DataFrame, model_metrics_df: DataFrame
) -> DataFrame:
    """Build the evaluation page, with one row per panel entry.

    The panels are ``model`` and ``total``, plus ``distribution``, ``accuracy`` and
    ``top_products`` if there are predictions.
    """
    summary_df = summarize_metrics(model_metrics_df)
    model_rows_df = summary_df.select(
        explode_to_rows(
            {"panel": "model", "row_no": row_no, "name": name, "shown": col(name)}
            for row_no, name in enumerate(summary_df.columns, 1)
        )
    )
    count_row_specs = [
        {"panel": "total", "row_no": 1, "amount": col("total")},
        *(
            {
                "panel": "distribution",
                "row_no": row_no,
                "name": title,
                "amount": col(name),
            }
            for row_no, (name, title) in enumerate(CLASS_TITLES.items(), 1)
        ),
        {
            "panel": "accuracy",
            "row_no": 1,
            "amount": col("n_correct"),
            "shown": _formatted_accuracy(),
        },
    ]
    count_rows_df = (
        _aggregate_test_totals(test_predictions_df)
        .select("total", explode_to_rows(count_row_specs))
        .where((col("panel") == "total") | (col("total") > 0))
    )
    product_rows_df = top_products(test_predictions_df).select(
        lit("top_products").alias("panel"),
        "row_no",
        col("product_id").alias("name"),
        col("n_reviews").alias("amount"),
    )
    return _build_page(
        [model_rows_df, count_rows_df, product_rows_df], EVALUATION_PAGE_SCHEMA
    )


def _build_page(panel_dfs: Sequence[DataFrame], schema: str) -> DataFrame:
    page_df, *remaining_dfs = panel_dfs
    for panel_df in remaining_dfs:
        page_df = page_df.unionByName(panel_df, allowMissingColumns=True)
    return conform_to_schema(page_df, schema)
