"""Detect benchmark contamination in a training corpus using DataFrame operations.

Each word n-gram of a benchmark item is run as a phrase query against the corpus's positional index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

from starsift.llm.positional_index import (
    tokenize_for_index,
    split_raw_words,
    with_matches,
)
from starsift.llm.rows import null_to_empty, unpack_rows

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / CONTAMINATION_DENOMINATOR of its words overlap the benchmark.
CONTAMINATION_DENOMINATOR = 20


def build_benchmark_ngrams(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``query_id`` and ``words`` for each n-gram of each item. Items shorter than ``window`` yield one row."""
    items = benchmark.select(
        null_to_empty("item_id").alias("query_id"),
        tokenize_for_index(null_to_empty("text")).alias("all_words"),
    )
    start_pos = explode(
        sequence(lit(1), greatest(size("all_words") - window + 1, lit(1)))
    )
    return items.withColumn("first", start_pos).select(
        "query_id", F.slice("all_words", "first", window).alias("words")
    )


def _with_overlap_counts(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slack: int,
    index: DataFrame | None,
) -> DataFrame:
    docs_with_matches = with_matches(
        docs, build_benchmark_ngrams(benchmark, window), slack, index
    )
    n_words = size(split_raw_words(null_to_empty("row.text"))).cast("long")
    match_spans = transform(
        "matches",
        lambda match: sequence(match["start"], match["start"] + match["length"] - 1),
    )
    matched_positions = array_distinct(flatten(match_spans))
    return docs_with_matches.withColumn("n_words", n_words).withColumn(
        "n_hit",
        size(
            F.filter(matched_positions, lambda pos: pos.between(0, col("n_words") - 1))
        ).cast("long"),
    )


def _is_contaminated(threshold_denominator: int) -> Column:
    return (col("n_hit") > 0) & (threshold_denominator * col("n_hit") >= col("n_words"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
    slack: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``matches`` and ``contaminated`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by a matching
    benchmark n-gram. ``item_ids`` lists the matched items as sorted strings, with a null ID as the empty
    string. See ``search_phrases`` for ``matches``, ``slack`` and ``index``. Null and empty texts have no
    words, so such documents are never contaminated and such items never match. An empty benchmark matches nothing.
    """
    return unpack_rows(
        _with_overlap_counts(docs, benchmark, window, slack, index),
        n_words=col("n_words"),
        n_hit=col("n_hit"),
        item_ids=array_sort(array_distinct("matches.query_id")),
        matches=col("matches"),
        contaminated=_is_contaminated(threshold_denominator),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_denominator: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Return the uncontaminated documents unchanged, with the same columns as ``docs``."""
    return unpack_rows(
        _with_overlap_counts(docs, benchmark, window, 0, None).where(
            ~_is_contaminated(threshold_denominator)
        )
    )
