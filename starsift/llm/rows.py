"""Row-handling conventions and helpers shared by all operators.

* An operator returns one row per input row and preserves all input columns. A result column replaces
  an input column of the same name (case-insensitive); no other column names are reserved.
* A null text is treated as empty. A null ``doc_id`` sorts after every other id.
* A document is identified by its id and text. Rows that match on both get the same result; rows that
  share only the id are distinct documents, and neither precedes the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)

NULL_ID_SENTINEL = 2**63 - 1

# Composite document key: the id, plus a text hash that distinguishes rows with the same id.
DOC_KEY = ["doc", "tag"]

MAX_BROADCAST_ROWS = 500_000

WHITE_SPACE = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def null_to_empty(text: str) -> Column:
    """Return the named column as a string, with nulls replaced by the empty string."""
    return coalesce(col(text).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )


def _key() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.hash(null_to_empty("text")).alias("tag")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and a non-null ``text`` column."""
    return docs.select(*_key(), null_to_empty("text").alias("text"))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Force column evaluation before a subsequent explode, leaving the rows unchanged.

    Generated code evaluates a column where it is first used, which would be once per exploded
    row. Passing the columns through a single-row generator forces them to be evaluated here.
    """
    return df.select(inline(array(struct("*"))))


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add any ``extra_columns``."""
    return df.select(
        *(column.alias(name) for name, column in extra_columns.items()),
        struct("*").alias("row"),
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and the input columns packed in a ``row`` struct."""
    doc_id, text_hash = _key()
    return pack_rows(docs, doc=doc_id, tag=text_hash)


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and append ``result_columns``."""
    input_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )


def append_struct_fields(df: DataFrame, struct_col: str = "result") -> DataFrame:
    """Expand the ``row`` struct into top-level columns and append the fields of ``struct_col``."""
    return unpack_rows(
        df,
        **{
            name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names
        },
    )


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace ``row.text`` and update ``row.n_chars`` if that field exists."""
    row = col("row").withField("text", text)
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text).cast("long"))
    return df.withColumn("row", row)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate when the join keys may be heavily skewed.

    Spark splits a skewed join only if both sides are shuffled for it, so the aggregate is rebalanced
    first to discard the partitioning left by its grouping.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow table and mark it for broadcast if it has at most ``max_rows`` rows; else it is shuffled."""
    return broadcast(df) if df.count() <= max_rows else df
