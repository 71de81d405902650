"""Remove every long byte string that occurs more than once in the corpus, using blockwise suffix arrays.

A global suffix array would shuffle many bytes per byte of text. Instead, ``repeats`` partitions the
suffixes into blocks by the winnowed anchor of their prefix, which co-locates all suffixes that start
with the same long string. Each block's suffix array is built bucket by bucket with a difference cover
(``suffix_sorting``), and adjacent suffixes that share such a prefix are repeats. Hashes are used only
for grouping: a byte is removed only if a suffix array confirms that it, or a copy of it, occurs twice.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.llm.batches import apply_row_udf
from starsift.llm.repeats import (
    SegmentBlock,
    RepeatSearch,
    runs_to_spans,
    between,
    with_repeats,
)
from starsift.llm.rows import null_to_empty, append_struct_fields
from starsift.llm.suffix_sorting import SuffixSorter

MIN_BYTES = 400
CROWD = 256

_SHORTEST_SUPPORTED = 8
_RESULT = "struct<n_bytes: long, n_removed: long, repeats: array<struct<start: int, end: int>>, kept_bytes: binary>"


def repeated_suffixes(
    min_bytes: int, block: SegmentBlock, _gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans covered by ``min_bytes``-long prefixes shared by adjacent suffixes in the suffix array."""
    window_counts = np.diff(block.offsets) - min_bytes + 1
    positions = np.arange(window_counts.sum()) + np.repeat(
        block.offsets[:-1] - (np.cumsum(window_counts) - window_counts), window_counts
    )
    sorter = SuffixSorter(block.units, depth=min_bytes)
    is_repeated = np.zeros(len(block.units) + 1, np.int8)
    for bucket in sorter.sorted_buckets(positions):
        prefixes = sorter.prefixes(bucket, min_bytes)
        duplicate_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        is_repeated[bucket[duplicate_indices]] = is_repeated[
            bucket[duplicate_indices + 1]
        ] = 1
    transitions = np.diff(is_repeated, prepend=np.int8(0))
    return (
        np.flatnonzero(transitions == 1),
        np.flatnonzero(transitions == -1) + min_bytes - 1,
    )


def cut_bytes(text: bytes, edges: list[int] | None) -> tuple:
    spans = runs_to_spans(edges)
    kept_bytes = b"".join(text[gap] for gap in between(spans, len(text)))
    return len(text), len(text) - len(kept_bytes), spans, kept_bytes


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd: int = CROWD
) -> DataFrame:
    """Remove duplicate byte strings, adding ``n_bytes``, ``n_removed``, ``repeats`` and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of ``min_bytes`` consecutive bytes that also occur
    at any other position: in another document, in the same one, or in a duplicate row. Matches are found
    in the original input and never cross a document boundary. All occurrences are removed, including
    overlapping ones. ``repeats`` lists the maximal removed spans as byte offsets. A span may start or end
    inside a multibyte character, so the remaining text is returned as bytes. A null text is treated as
    empty. ``crowd`` is the hot-key threshold and never affects the result.
    """
    if min_bytes < _SHORTEST_SUPPORTED:
        raise ValueError(f"repeats must have at least {_SHORTEST_SUPPORTED} bytes")
    search = RepeatSearch(
        window=min_bytes,
        grams=(min_bytes // 3, min_bytes * 19 // 20),
        crowd=crowd,
        earlier_documents_only=False,
        unit_type=np.uint8,
        to_units=partial(np.frombuffer, dtype=np.uint8),
        compare=partial(repeated_suffixes, min_bytes),
    )
    result = apply_row_udf(
        cut_bytes, _RESULT, null_to_empty("row.text").cast("binary"), col("runs")
    )
    return append_struct_fields(with_repeats(docs, search).withColumn("result", result))
