"""Parse delivered review CSV files line by line, so a malformed line cannot corrupt adjacent records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from starsift.functions.csv import is_complete_record, extract_raw_fields, unquote_field
from starsift.functions.numbers import parse_digits
from starsift.sources.review_csv import HEADER

OK, MALFORMED = "ok", "malformed"
FIELDS = ("raw_id", *list(HEADER.values())[1:])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``csv_line`` independently, adding ``status`` and the ten string fields.

    The status is ``blank``, ``header``, ``ok`` or ``malformed``. Fields are populated only for ``ok``
    lines. Values are neither trimmed nor validated; an empty field is null.
    """
    line = col("csv_line")
    raw_fields = col("_pieces")
    raw_fields_df = lines.withColumn("_pieces", extract_raw_fields(line))
    status = (
        when(line == "", "blank")
        .when(line.startswith("Id,ProductId,"), "header")
        .when(is_complete_record(line, raw_fields, len(FIELDS)), OK)
        .otherwise(MALFORMED)
    )
    fields = {
        name: when(col("status") == OK, unquote_field(get(raw_fields, position)))
        for position, name in enumerate(FIELDS)
    }
    return (
        raw_fields_df.withColumn("status", status).withColumns(fields).drop("_pieces")
    )


def _review_id() -> Column:
    return parse_digits(col("raw_id"), 18)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are malformed or have no numeric ID, unchanged, with the rejection ``reason``."""
    status = col("status")
    reason = when(status == MALFORMED, MALFORMED).when(
        (status == OK) & _review_id().isNull(), "bad_id"
    )
    flagged_df = parsed_df.select(
        "line_id", "file_name", "csv_line", reason.alias("reason")
    )
    return flagged_df.where(col("reason").isNotNull())


def extract_reviews(parsed_df: DataFrame) -> DataFrame:
    """Return the reviews from lines with a numeric ID, each with its ``line_id``."""
    reviews = parsed_df.select(_review_id().alias("review_id"), *FIELDS[1:], "line_id")
    return reviews.where(col("review_id").isNotNull())
