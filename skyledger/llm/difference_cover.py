"""Blockwise suffix sorting with a difference cover, based on Kärkkäinen's "Fast BWT in small space" (2007).

For any two positions, a shift smaller than the period moves both onto the cover. Once the cover suffixes are ranked,
two suffixes that share their first ``PERIOD`` bytes can be ordered by comparing two ranks, regardless of the length of
their common prefix. Each bucket can then be sorted independently, with only one bucket's keys in memory at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import changes

PERIOD = 64
# Every remainder modulo the period is a difference of two of these.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
BUCKET_SUFFIXES = 1 << 16

_PREFIX_BYTES = 8


def _build_shift_table() -> np.ndarray:
    """Build a lookup table of the smallest shift that moves each pair of remainders onto the cover."""
    remainders = np.arange(PERIOD)
    in_cover = np.isin((remainders[:, None] + remainders) % PERIOD, COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFTS = _build_shift_table()
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one member."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


class SuffixSorter:
    """Sorts selected suffixes of a text. A suffix sorts before any longer suffix that has it as a prefix."""

    def __init__(self, text: bytes, bucket_size: int = BUCKET_SUFFIXES):
        self._bytes = np.frombuffer(text + bytes(2 * PERIOD), np.uint8)
        self._bucket_suffixes = bucket_size
        self._cover_ranks = self._rank_cover(len(text))

    def buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield buckets of positions in suffix order. Suffixes with the same 8-byte prefix share a bucket."""
        for bucket, is_group_start in self._by_first_period(positions):
            yield self._break_ties(bucket, is_group_start)

    def strings(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return the substring of ``length`` bytes starting at each position."""
        return sliding_window_view(self._bytes, length)[positions].view(f"S{length}")[
            :, 0
        ]

    def _by_first_period(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets sorted by the first ``PERIOD`` bytes, each with a mask of where that sort key changes."""
        prefixes = self.strings(positions, _PREFIX_BYTES).view(">u8").astype(np.uint64)
        order = np.argsort(prefixes)
        positions = positions[order]
        prefixes = prefixes[order]
        splitters = np.unique(
            np.searchsorted(prefixes, prefixes[:: self._bucket_suffixes])
        )
        for bucket in np.split(positions, splitters)[1:]:
            keys = self.strings(bucket, PERIOD)
            order = np.argsort(keys, kind="stable")
            yield bucket[order], changes(keys[order])

    def _cover_index(self, positions: np.ndarray) -> np.ndarray:
        return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]

    def _rank_cover(self, length: int) -> np.ndarray:
        """Rank the cover suffixes by their first ``PERIOD`` bytes, then break ties by prefix doubling."""
        cover = (np.arange(0, length + 2 * PERIOD, PERIOD)[:, None] + COVER).ravel()
        # Ranks past the end are negative and decreasing, so a shorter suffix sorts before a longer one of zero bytes.
        ranks = length - 1 - cover
        num_ranked, tied = 0, [np.empty(0, np.int64)]
        for bucket, is_group_start in self._by_first_period(cover[cover < length]):
            members = self._cover_index(bucket)
            ranks[members] = (
                num_ranked
                + np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
            )
            tied.append(members[_is_tied(is_group_start)])
            num_ranked += len(bucket)
        members, stride = np.concatenate(tied), len(COVER)
        rank_range = num_ranked - ranks.min()
        while len(members):
            keys = ranks[members] * rank_range + ranks[members + stride]
            order = np.argsort(keys)
            members = members[order]
            is_group_start = changes(keys[order])
            indices = np.arange(len(members))
            prev_group_starts = np.maximum.accumulate(indices * changes(ranks[members]))
            ranks[members] += (
                np.maximum.accumulate(indices * is_group_start) - prev_group_starts
            )
            members = members[_is_tied(is_group_start)]
            stride = 2 * stride
        return ranks

    def _break_ties(self, bucket: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Quicksort all tied groups at once, comparing each suffix with its group's pivot by two cover ranks."""
        rng = np.random.default_rng(0)
        tied_indices = np.flatnonzero(_is_tied(is_group_start))
        is_group_start = is_group_start[tied_indices]
        while len(tied_indices):
            suffixes, starts, group = (
                bucket[tied_indices],
                np.flatnonzero(is_group_start),
                np.cumsum(is_group_start) - 1,
            )
            pivots = suffixes[
                rng.integers(starts, np.append(starts[1:], len(tied_indices)))
            ][group]
            shift = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            ranks, pivot_ranks = (
                self._cover_ranks[self._cover_index(pos + shift)]
                for pos in (suffixes, pivots)
            )
            partitions = 3 * group + np.sign(ranks - pivot_ranks)
            order = np.argsort(partitions, kind="stable")
            bucket[tied_indices], is_group_start = suffixes[order], changes(
                partitions[order]
            )
            still_tied = _is_tied(is_group_start)
            tied_indices = tied_indices[still_tied]
            is_group_start = is_group_start[still_tied]
        return bucket
