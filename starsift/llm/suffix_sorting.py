"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen (2007).

Suffixes are sorted one bucket at a time by their first ``PERIOD`` bytes. To avoid long comparisons on
ties, the suffixes at the positions of a difference cover are ranked in advance. For any two suffixes,
a common shift of less than ``PERIOD`` bytes moves both to sampled positions, whose ranks break the tie.
Apart from the text and those ranks, only one bucket's sort keys are held in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SIZE = 8192


def _build_shift_table() -> np.ndarray:
    """Build a lookup table of the smallest shift that moves both of two residues into the cover."""
    in_cover = np.isin(
        (np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
    )
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFTS = _build_shift_table()


class SuffixSorter:
    """Sorts the suffixes of a byte string lexicographically by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int, bucket_size: int = BUCKET_SIZE):
        self._depth = depth
        self._bucket_size = bucket_size
        self._periods = len(text) // PERIOD + 2
        self._text = np.zeros((self._periods + 1) * PERIOD + depth, np.uint8)
        self._text[: len(text)] = text
        self._ranks = self._rank_sample()

    def prefixes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the first ``length`` bytes of each suffix as strings that compare bytewise."""
        return (
            sliding_window_view(self._text, length)[positions]
            .view(f"S{length}")
            .ravel()
        )

    def _by_head(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets sorted by the first ``PERIOD`` bytes, each with a mask of where that prefix changes."""
        bucket_keys = self.prefixes(positions, 8).view(">u8").astype(np.uint64)
        sample = np.sort(bucket_keys[::32])
        splitters = np.unique(sample[:: max(1, self._bucket_size // 32)][1:])
        bucket_ids = np.searchsorted(splitters, bucket_keys).astype(
            np.min_scalar_type(len(splitters))
        )
        bucketed_positions = positions[np.argsort(bucket_ids, kind="stable")]
        for bucket in filter(
            len, np.split(bucketed_positions, np.cumsum(np.bincount(bucket_ids))[:-1])
        ):
            prefixes = self.prefixes(bucket, PERIOD)
            order = np.argsort(prefixes)
            prefixes = prefixes[order]
            yield bucket[order], np.r_[True, prefixes[1:] != prefixes[:-1]]

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes to at least ``depth`` bytes by prefix doubling. Ranks are indexed by position."""
        sample = (
            np.arange(self._periods)[:, None] * PERIOD + np.array(DIFFERENCE_COVER)
        ).ravel()
        ranks = np.zeros(self._periods * PERIOD, np.int32)
        rank_offset = 0
        for bucket, is_new_prefix in self._by_head(sample):
            ranks[bucket] = rank_offset + np.cumsum(is_new_prefix)
            rank_offset += int(is_new_prefix.sum())
        sample_ranks = ranks[sample].astype(np.int64)
        prefix_length = PERIOD
        while prefix_length < self._depth:
            step = prefix_length // PERIOD * len(DIFFERENCE_COVER)
            next_ranks = np.r_[sample_ranks, np.zeros(step, np.int64)][step:]
            sample_ranks = (
                np.unique(sample_ranks << 32 | next_ranks, return_inverse=True)[1] + 1
            )
            prefix_length *= 2
        ranks[sample] = sample_ranks
        return ranks

    def _break_ties(self, bucket: np.ndarray, is_new_prefix: np.ndarray) -> None:
        """Sort all groups of equal prefixes in place with a vectorized quicksort, comparing by sample ranks."""
        indices = np.arange(len(bucket))
        group_ids = np.cumsum(is_new_prefix)
        is_unresolved = np.ones(len(bucket), bool)
        while True:
            same_group = group_ids[1:] == group_ids[:-1]
            is_unresolved &= np.r_[False, same_group] | np.r_[same_group, False]
            indices = indices[is_unresolved]
            group_ids = group_ids[is_unresolved]
            if not len(indices):
                return
            group_starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
            group_sizes = np.diff(group_starts, append=len(indices))
            suffixes = bucket[indices]
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            shift = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._ranks[suffixes + shift] - self._ranks[pivots + shift]
            )
            group_ids = 3 * np.repeat(group_starts, group_sizes) + comparison
            order = np.argsort(group_ids, kind="stable")
            bucket[indices], group_ids, is_unresolved = (
                suffixes[order],
                group_ids[order],
                comparison[order] != 0,
            )

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same first 8 bytes share a bucket."""
        for bucket, is_new_prefix in self._by_head(positions):
            self._break_ties(bucket, is_new_prefix)
            yield bucket
