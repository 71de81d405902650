"""Column expressions for parsing numbers from dirty strings, and for computing and formatting ratios."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, split, try_divide, when


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Invalid input returns null."""
    return when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("long"))


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits. Invalid input returns null."""
    return when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def int_or_zero(text: Column) -> Column:
    """Parse like ``parse_long`` but default to 0, so that invalid input never fails a job."""
    return coalesce(parse_long(text), lit(0))


def total(counts: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null when there are no values to aggregate."""
    return coalesce(F.sum(counts), lit(0))


def rounded_share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio rounded half up to four decimal places, or null if ``denominator`` is 0."""
    return F.round(try_divide(numerator, denominator), 4)


def format_percent(share: Column) -> Column:
    """Format a ratio as a percentage such as ``81.05%``. Uses decimals for reliable half-up rounding."""
    percent = (share.try_cast("decimal(18,4)") * 100).cast("decimal(18,2)")
    return concat(percent.cast("string"), lit("%"))


def constant_array(values: Iterable[int | float], element_type: str) -> Column:
    """Build a non-empty array literal. Values are sent as one string to avoid a JVM call per element."""
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")
