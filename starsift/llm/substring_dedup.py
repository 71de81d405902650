"""Seed-and-extend deduplication of passages that already occur in a document with a smaller id.

``repeats`` joins the documents on winnowed anchors. Each anchor shared by two documents is a seed:
the match is extended word by word in both directions, and kept if it reaches the length
threshold. Overlapping matches are merged into maximal repeats. Winnowing guarantees a seed in every
window, so no repeat of that length is missed.
"""

from functools import partial
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from starsift.llm.batches import apply_row_udf
from starsift.llm.repeats import (
    SegmentBlock,
    RepeatSearch,
    runs_to_spans,
    between,
    with_repeats,
)
from starsift.llm.rows import null_to_empty, append_struct_fields

MIN_WORDS = 50
HOT_KEY_THRESHOLD = 64

_RESULT_SCHEMA = "struct<n_words: long, n_removed: long, repeats: array<struct<start: int, end: int>>, kept_text: string>"


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def extend_seeds(
    min_words: int, block: SegmentBlock, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each seed against earlier documents and return the spans matching at least ``min_words`` words."""
    # Build one row of words per segment, aligned on the seeds. The outermost columns are out of bounds
    # for every segment, which guarantees that each extension terminates.
    seed_column = min_words - gram + 1
    seeds = block.offsets[:-1] + block.anchor_at
    positions = seeds[:, None] + np.arange(-seed_column, min_words + 1)
    in_bounds = (positions >= block.offsets[:-1, None]) & (
        positions < block.offsets[1:, None]
    )
    words = block.units[np.where(in_bounds, positions, 0)]

    max_left = np.zeros(len(seeds), np.int64)
    max_right = np.zeros(len(seeds), np.int64)
    for lag in count(1):
        earlier = np.flatnonzero(block.group[lag:] == block.group[:-lag])
        if not len(earlier):
            break
        earlier = earlier[block.doc[earlier] < block.doc[earlier + lag]]
        later = earlier + lag
        is_equal = (
            (words[earlier] == words[later]) & in_bounds[earlier] & in_bounds[later]
        )
        left = is_equal[:, seed_column - 1 :: -1].argmin(axis=1)
        right = is_equal[:, seed_column:].argmin(axis=1)
        meets_threshold = left + right >= min_words
        max_left[later] = np.maximum(max_left[later], left * meets_threshold)
        max_right[later] = np.maximum(max_right[later], right * meets_threshold)
    has_match = max_right > 0
    return (seeds - max_left)[has_match], (seeds + max_right)[has_match]


def cut_words(text: bytes, edges: list[int] | None) -> tuple:
    words, spans = text.split(), runs_to_spans(edges)
    kept_words = (
        list(chain.from_iterable(words[gap] for gap in between(spans, len(words))))
        if spans
        else words
    )
    return (
        len(words),
        len(words) - len(kept_words),
        spans,
        b" ".join(kept_words).decode(errors="replace"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove duplicate passages, adding ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in the original
    text of a document with a smaller id. Words are split on ASCII whitespace and compared by their
    64-bit hashes, without normalization. ``repeats`` lists the maximal removed spans as word offsets,
    and ``kept_text`` joins the remaining words with single spaces. Repeats within a document, or among
    rows with the same id, are kept. A null or empty text has no words. ``crowd`` is the hot-key
    threshold and never affects the result.
    """
    search = RepeatSearch(
        window=min_words,
        grams=(max(1, min_words * 2 // 5), max(1, min_words * 9 // 10)),
        crowd=crowd,
        earlier_documents_only=True,
        unit_type=np.uint64,
        to_units=_hash_words,
        compare=partial(extend_seeds, min_words),
    )
    result = apply_row_udf(
        cut_words, _RESULT_SCHEMA, null_to_empty("row.text").cast("binary"), col("runs")
    )
    return append_struct_fields(with_repeats(docs, search).withColumn("result", result))
