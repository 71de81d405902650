"""Candidate generation and matching for repeated substrings in a corpus.

Both exact deduplicators must compare equal windows across the corpus without shuffling a row or
a copy of the text for every window. Documents are therefore split into segments around winnowed
anchors and joined on those anchors:

1. Segments with a unique anchor cannot contain a repeat and are filtered out.
2. Segments with the same 64-bit anchor hash and 64-bit content hash form an equivalence class. Only
   the first member is compared, plus the last if the search needs to verify the duplicate. A third
   of the corpus may be duplicates.
3. The content of these representatives is fetched, and those that share an anchor are compared in
   one task. A match in a representative applies to its whole class.
4. A hot anchor, such as a boilerplate line on every page of a site, would make its group unbounded.
   Its segments are split again around longer anchors, up to the window length, at which point a
   group contains only exact duplicates.

Time and memory are linear in document length, even if a document repeats one character or word.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.llm.batches import blocks, get_block_ranges
from starsift.llm.rows import (
    DOC_KEY,
    join_skewed_aggregate,
    pack_keyed_rows,
    select_keyed_texts,
)
from starsift.llm.sieves import bloom_left_join, bloom_prefilter
from starsift.llm.storage import Workspace, keep, workspace
from starsift.llm.winnowing import Winnower, collapse_runs

# A chunk is the input to segmentation: initially a whole document, later a hot-anchor segment at offset ``piece``.
_CHUNK_KEY = [*DOC_KEY, "piece"]
_CLASS_KEY = ["anchor", "fingerprint"]
_SEEDS_SCHEMA = "doc long, tag int, piece int, start int, length int, anchor_at int, anchor long, fingerprint long, reach int"
_FETCH_COLUMNS = [
    "start",
    "anchor_at",
    *_CLASS_KEY,
    "reach",
    "crowded",
    "contested",
    "proofs",
]
_CONTENTS_SCHEMA = (
    "doc long, tag int, start int, anchor_at int, anchor long, fingerprint long, reach int, "
    "crowded boolean, contested boolean, proofs int, content binary"
)
# A repeated span within an equivalence class, with offsets relative to the start of each member.
_MATCHES_SCHEMA = "anchor long, fingerprint long, first int, end int"

_UNITS_PER_SPLIT = 2**16
_SEGMENTS_PER_BLOCK = 2048


class SegmentBlock(NamedTuple):
    """Segments to compare, sorted by ``group`` and ``doc``. An anchor group is never split across blocks.

    ``units`` holds their concatenated contents, and segment ``n`` is ``units[offsets[n]:offsets[n + 1]]``.
    """

    group: np.ndarray
    doc: np.ndarray
    anchor_at: np.ndarray
    offsets: np.ndarray
    units: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration that defines a repeat and how segments with the same anchor are compared."""

    window: int
    # Anchor length at each level. The window length is added as the final level.
    grams: tuple[int, ...]
    # Hot-key threshold: an anchor with more occurrences than this is flagged as ``crowded``.
    crowd: int
    # If True, only matches in documents with a smaller id count, so later class members are repeats.
    # If False, matches anywhere count, and the comparison must verify them.
    earlier_documents_only: bool
    unit_type: type
    to_units: Callable[[bytes], np.ndarray]
    # Takes a block and its gram length, and returns the start and end offsets of its repeats in ``units``.
    compare: Callable[[SegmentBlock, int], tuple[np.ndarray, np.ndarray]]


def _to_record_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(list(columns), [str(n) for n in range(len(columns))])


def _to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)


def _extract_seeds(
    to_units: Callable, gram: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Winnow each chunk's ``content`` into ``_SEEDS_SCHEMA`` rows, using overlapping splits for long chunks."""
    winnower = Winnower(gram, window, capacity=2 * _UNITS_PER_SPLIT + window)
    for batch in batches:
        doc, tag, chunk_start, chunk_reach = (
            batch[name].to_numpy() for name in (*_CHUNK_KEY, "reach")
        )
        for block_start, block_end in get_block_ranges(batch["content"]):
            splits = [
                (row, offset, units[offset : offset + _UNITS_PER_SPLIT + window - 1])
                for row, units in enumerate(
                    map(to_units, batch["content"][block_start:block_end].to_pylist()),
                    block_start,
                )
                for offset in range(0, len(units) - window + 1, _UNITS_PER_SPLIT)
            ]
            for low, high in blocks(
                np.array([len(split[2]) for split in splits], np.int64),
                _UNITS_PER_SPLIT,
            ):
                rows, offsets, sequences = zip(*splits[low:high])
                segments, reach = collapse_runs(winnower.cut(sequences))
                row = np.array(rows)[segments.sequence]
                start = (
                    chunk_start[row]
                    + np.array(offsets)[segments.sequence]
                    + segments.start
                )
                yield _to_record_batch(
                    doc[row],
                    tag[row],
                    chunk_start[row],
                    _to_int32(start),
                    _to_int32(segments.length),
                    _to_int32(segments.anchor_at),
                    segments.anchor,
                    segments.fingerprint,
                    _to_int32(reach + chunk_reach[row]),
                )


def _fetch_contents(
    to_units: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in each chunk's ``wanted`` column as ``_CONTENTS_SCHEMA`` rows."""
    for batch in batches:
        for block_start, block_end in get_block_ranges(batch["content"]):
            rows = batch[block_start:block_end]
            row_indices = np.repeat(
                np.arange(len(rows)), pc.list_value_length(rows["wanted"]).to_numpy()
            )
            length, start, *other_columns = rows["wanted"].flatten().flatten()
            units = list(map(to_units, rows["content"].to_pylist()))
            offsets = start.to_numpy() - rows["piece"].to_numpy()[row_indices]
            locations = zip(row_indices.tolist(), offsets.tolist(), length.to_pylist())
            contents = pa.array(
                [
                    units[n][offset : offset + size].tobytes()
                    for n, offset, size in locations
                ],
                pa.binary(),
            )
            yield _to_record_batch(
                rows["doc"].take(row_indices),
                rows["tag"].take(row_indices),
                start,
                *other_columns,
                contents,
            )


def _compare_groups(
    search: RepeatSearch, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the ``members`` of each group and yield the matches as ``_MATCHES_SCHEMA`` rows."""
    for batch in batches:
        group_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for block_start, block_end in blocks(group_sizes, _SEGMENTS_PER_BLOCK):
            *numeric_columns, contents = (
                batch["members"][block_start:block_end].flatten().flatten()
            )
            doc, anchor, fingerprint, anchor_at = (
                column.to_numpy() for column in numeric_columns
            )
            units = np.frombuffer(b"".join(contents.to_pylist()), search.unit_type)
            offsets = (
                np.r_[0, np.cumsum(pc.binary_length(contents).to_numpy())]
                // units.itemsize
            )
            group = np.repeat(
                np.arange(block_start, block_end), group_sizes[block_start:block_end]
            )
            starts, ends = search.compare(
                SegmentBlock(group, doc, anchor_at, offsets, units), gram
            )
            member_indices = np.searchsorted(offsets, starts, side="right") - 1
            relative_bounds = (
                _to_int32(bounds - offsets[member_indices]) for bounds in (starts, ends)
            )
            yield _to_record_batch(
                anchor[member_indices], fingerprint[member_indices], *relative_bounds
            )


def _classify_segments(
    seeds_df: DataFrame, search: RepeatSearch, ws: Workspace
) -> DataFrame:
    """Return the segments with a shared anchor, flagged with how each must be processed.

    ``copy`` marks a repeat that needs no comparison. ``contested`` marks a segment that must be compared
    with the other classes of its anchor. ``proofs`` is the number of times a segment is included in the
    comparison to verify that its class occurs twice.
    """
    position = (
        col("doc") if search.earlier_documents_only else struct(*_CHUNK_KEY, "start")
    )
    is_first = position == col("first")
    is_last = position == col("last")
    has_duplicates = col("members") > 1
    if search.earlier_documents_only:
        is_shared = F.min("doc") < F.max("doc")
        is_copy = ~is_first
        verification_count = lit(0)
    else:
        is_shared = count("*") > 1
        is_copy = lit(False)
        verification_count = when(
            has_duplicates, is_first.cast("int") + is_last.cast("int")
        ).otherwise(0)
    anchor_stats_df = seeds_df.groupBy("anchor").agg(
        is_shared.alias("shared"),
        (F.min("fingerprint") < F.max("fingerprint")).alias("varied"),
        (count("*") > search.crowd).alias("crowded"),
    )
    candidates_df = ws.store(
        join_skewed_aggregate(
            seeds_df, anchor_stats_df.where("shared").drop("shared"), "anchor"
        ),
        "hits",
    )
    class_stats_df = candidates_df.groupBy(*_CLASS_KEY).agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        count("*").alias("members"),
    )
    classified_df = join_skewed_aggregate(
        candidates_df, class_stats_df, _CLASS_KEY
    ).select(
        *seeds_df.columns,
        "crowded",
        is_copy.alias("copy"),
        (col("varied") & is_first).alias("contested"),
        verification_count.alias("proofs"),
    )
    return ws.store(classified_df, "judged")


def _compare_segments(
    contents_df: DataFrame, search: RepeatSearch, gram: int
) -> DataFrame:
    """Find matches among the segments of each anchor. For hot anchors, compare only within each class."""
    num_copies = greatest("proofs", (col("contested") & ~col("crowded")).cast("int"))
    replicated_df = contents_df.withColumn(
        "nth", explode(array_repeat(lit(0), num_copies))
    )
    members = array_sort(
        collect_list(struct("doc", *_CLASS_KEY, "anchor_at", "content"))
    ).alias("members")
    groups_df = replicated_df.groupBy(
        "anchor", when(col("crowded"), col("fingerprint"))
    ).agg(members)
    return (
        groups_df.select("members")
        .mapInArrow(partial(_compare_groups, search, gram), _MATCHES_SCHEMA)
        .distinct()
    )


def _find_repeat_spans(
    docs: DataFrame, search: RepeatSearch, ws: Workspace
) -> DataFrame:
    """Return ``DOC_KEY``, ``start`` and ``end`` of spans whose union covers exactly the repeated windows."""

    def to_document_spans(
        segments_df: DataFrame, start_offset: Column, end_offset: Column
    ) -> DataFrame:
        start = col("start")
        return segments_df.select(
            *DOC_KEY,
            (start + start_offset).alias("start"),
            (start + end_offset + col("reach")).alias("end"),
        )

    chunks_df = select_keyed_texts(docs).selectExpr(
        *DOC_KEY, "0 AS piece", "0 AS reach", "CAST(text AS binary) AS content"
    )
    to_units, span_dfs = search.to_units, []
    for gram in sorted({*search.grams, search.window}):
        seeds_df = ws.store(
            chunks_df.mapInArrow(
                partial(_extract_seeds, to_units, gram, search.window), _SEEDS_SCHEMA
            ),
            "seeds",
        )
        # At the last level, classes share an anchor only on a hash collision, so no anchor is treated as hot.
        classified_df = _classify_segments(seeds_df, search, ws).withColumn(
            "crowded", col("crowded") & (gram < search.window)
        )
        to_fetch_df = classified_df.where("contested OR proofs > 0")
        fetch_lists_df = to_fetch_df.groupBy(*_CHUNK_KEY).agg(
            collect_set(struct("length", *_FETCH_COLUMNS)).alias("wanted")
        )
        sources_df = (
            bloom_prefilter(chunks_df.drop("reach"), to_fetch_df, "doc")
            .join(fetch_lists_df, _CHUNK_KEY)
            .dropDuplicates(_CHUNK_KEY)
        )
        contents_df = ws.store(
            sources_df.mapInArrow(partial(_fetch_contents, to_units), _CONTENTS_SCHEMA),
            "contents",
        )
        matches_df = ws.store(_compare_segments(contents_df, search, gram), "findings")

        span_dfs.append(
            to_document_spans(classified_df.where("copy"), lit(0), col("length"))
        )
        span_dfs.append(
            to_document_spans(
                classified_df.where("NOT copy").join(matches_df, _CLASS_KEY),
                col("first"),
                col("end"),
            )
        )
        chunks_df = contents_df.where("crowded AND contested").select(
            *DOC_KEY, col("start").alias("piece"), "reach", "content"
        )
        to_units = partial(np.frombuffer, dtype=search.unit_type)
        if chunks_df.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``runs``, an array of alternating starts and ends."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_df = (
        spans_df.groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("reached", prev_max_end)
    )
    numbered_df = longest_df.withColumn(
        "run", count_if(col("start") > col("reached")).over(doc_window)
    )
    runs_df = numbered_df.groupBy(*DOC_KEY, "run").agg(
        array(F.min("start"), F.max("end")).alias("edges")
    )
    return runs_df.groupBy(*DOC_KEY).agg(
        sort_array(flatten(collect_list("edges"))).alias("runs")
    )


def with_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the packed rows with their repeat offsets in ``runs``. Decode them with ``runs_to_spans``."""
    with workspace(docs.sparkSession, "repeats") as ws:
        runs_df = keep(_merge_spans(_find_repeat_spans(docs, search, ws)), "repeats")
    return bloom_left_join(pack_keyed_rows(docs), runs_df, DOC_KEY)


def runs_to_spans(runs: list[int] | None) -> list[tuple[int, int]]:
    """Convert a row's flat ``runs`` array to ordered ``(start, end)`` pairs, with exclusive ends."""
    return list(zip(runs[::2], runs[1::2])) if runs else []


def between(spans: list[tuple[int, int]], length: int) -> Iterator[slice]:
    """Return the slices of a sequence that are not covered by ``spans``."""
    return map(
        slice, [0, *(end for _, end in spans)], [*(start for start, _ in spans), length]
    )
