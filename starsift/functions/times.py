"""Column expressions for review timestamps. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_from_unix_date, lit

from starsift.functions.labels import UNKNOWN
from starsift.functions.numbers import parse_digits

_SECONDS_PER_DAY = 86_400


def parse_review_timestamp(review_time: Column) -> Column:
    """Parse Unix epoch seconds. Returns null for date strings, words, milliseconds and padded values."""
    return parse_digits(review_time, 10)


def review_date(review_time: Column) -> Column:
    """Return the review date (between 1970 and 2286), or null if the timestamp is invalid."""
    return date_from_unix_date(
        (parse_review_timestamp(review_time) / _SECONDS_PER_DAY).cast("int")
    )


def review_year(review_time: Column) -> Column:
    """Return the review year, or null if the timestamp is invalid."""
    return F.year(review_date(review_time))


def format_year(year: Column) -> Column:
    """Format a year as a string, using ``unknown`` for null."""
    return coalesce(year.cast("string"), lit(UNKNOWN))
