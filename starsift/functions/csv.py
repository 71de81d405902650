"""Strict CSV parsing, to detect malformed records that Spark's reader would silently repair."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    when,
)

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# A field is either fully quoted with inner quotes doubled, or has no quotes, commas or line feeds.
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\n]*+)'


def extract_raw_fields(record: Column) -> Column:
    """Split a record into raw fields with quotes intact, stopping at the first malformed field."""
    return regexp_extract_all(
        concat(record, lit(",")), lit(rf'\G("{_QUOTED_CONTENT_PATTERN}"|[^",]*+),'), 1
    )


def is_complete_record(record: Column, fields: Column, num_fields: int) -> Column:
    """Check that ``extract_raw_fields`` consumed the whole record and returned ``num_fields`` fields."""
    return (size(fields) == num_fields) & (
        octet_length(array_join(fields, ",")) == octet_length(record)
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields become null."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def can_start_record(line: Column) -> Column:
    """Check that a physical line has valid quoting, assuming it starts outside a field."""
    return line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+(?:{_FIELD_PATTERN}\r?|"{_QUOTED_CONTENT_PATTERN})\z'
    )


def can_continue_field(line: Column) -> Column:
    """Check that a physical line has valid quoting, assuming it starts inside a quoted field."""
    return line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:"(?:,{_FIELD_PATTERN}(?=,|\r?\z))*+(?:\r|,"{_QUOTED_CONTENT_PATTERN})?)?\z'
    )


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, meaning the physical line opens or closes a multiline field."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def count_delimiters(line: Column) -> Column:
    """Count the unquoted commas in a physical line, assuming it starts outside a field."""
    return length(regexp_replace(line, r'"[^"]*+"?|[^",]++', ""))
