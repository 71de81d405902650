"""Splitting sequences into segments around anchors selected by winnowing.

For every window in a sequence of words or bytes, the anchor is the n-gram in it with the smallest
hash, the leftmost on a tie. The selection depends only on the window's content, so identical
windows have identical anchors at the same offset. A segment is the span covered by the
consecutive windows that share an anchor; each window belongs to exactly one segment.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from starsift.llm.batches import mix

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)


class Segments(NamedTuple):
    """Parallel arrays with one entry per segment. ``anchor_at`` is relative to ``start``, and ``start`` to its sequence."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def collapse_runs(segments: Segments) -> tuple[Segments, np.ndarray]:
    """Keep the first two of each run of identical segments, and return each kept segment's ``reach``.

    The reach is the offset to the last segment collapsed into it. Without collapsing, periodic text
    has one segment per period, and a repeated character one per window.
    """
    equals_previous = np.r_[False, np.diff(segments.sequence) == 0]
    for hashes in (segments.anchor, segments.fingerprint):
        equals_previous[1:] &= hashes[1:] == hashes[:-1]
    kept_indices = np.flatnonzero(
        ~(equals_previous & np.r_[False, equals_previous[:-1]])
    )
    last_collapsed = np.r_[kept_indices[1:], len(equals_previous)] - 1
    return (
        Segments(*(column[kept_indices] for column in segments)),
        segments.start[last_collapsed] - segments.start[kept_indices],
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of every ``window_size`` consecutive values, doubling the covered width on each pass."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Winnower:
    """Segments batches of sequences with up to ``capacity`` tokens (words or bytes) in total."""

    def __init__(self, gram: int, window: int, capacity: int):
        if not 0 < gram <= window or capacity > _POSITION_MASK:
            raise ValueError("a gram must fit in a window, and a batch in 24 bits")
        self._gram, self._window = gram, window
        self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(capacity, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(capacity, dtype=np.uint64)

    def _gram_hashes(self, tokens: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each n-gram from differences of prefix sums."""
        prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self._powers[: len(tokens)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return mix(gram_sums * self._inverse_powers[: len(gram_sums)])

    def cut(self, sequences: Sequence[np.ndarray]) -> Segments:
        """Split the sequences into segments. Each sequence must be at least one window long."""
        tokens = np.concatenate(sequences)
        hashes = self._gram_hashes(tokens)
        sort_keys = (hashes & ~_POSITION_MASK) | self._positions[: len(hashes)]
        window_anchors = (
            sliding_minimum(sort_keys, self._window - self._gram + 1) & _POSITION_MASK
        )

        sequence_ends = np.cumsum([len(sequence) for sequence in sequences])
        sequence_starts = np.r_[0, sequence_ends[:-1]]
        window_start_limits = sequence_ends - self._window + 1
        boundaries = np.unique(
            np.r_[
                np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1,
                sequence_starts,
                window_start_limits,
            ]
        )
        sequence_ids = np.searchsorted(sequence_ends, boundaries[:-1], side="right")
        in_bounds = boundaries[:-1] < window_start_limits[sequence_ids]
        sequence_ids = sequence_ids[in_bounds]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds] + self._window - 1

        anchors = window_anchors[starts].astype(np.int64)
        contents = map(
            memoryview(tokens).__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        fingerprints = np.fromiter(
            map(xxh3_64_intdigest, contents), np.uint64, len(starts)
        )
        return Segments(
            sequence_ids,
            starts - sequence_starts[sequence_ids],
            stops - starts,
            anchors - starts,
            hashes[anchors].view(np.int64),
            fingerprints.view(np.int64),
        )
