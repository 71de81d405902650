"""Unpivot one wide row of aggregates into a fixed list of rows."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_to_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Emit one row per mapping of column names to columns or literals. Missing keys become null.

    Reports use this after a conditional aggregation, which needs only one scan and retains empty groups.
    """
    rows = list(rows)
    column_names = dict.fromkeys(name for row in rows for name in row)
    structs = [
        struct(*(lit(row.get(name)).alias(name) for name in column_names))
        for row in rows
    ]
    return inline(array(*structs))
