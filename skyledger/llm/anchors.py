"""Minimizer anchors: keys that are always shared by identical byte windows and usually by adjacent ones.

A window's anchor, or minimizer, is the minimum hash of its shorter substrings. This splits a text into segments of
consecutive windows, several dozen per anchor, so only segments need to be shuffled.
"""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import find_run_starts

_WORD_BYTES = 8
_MAX_ANCHOR_BYTES = 32
_WINDOWS_PER_TILE = 1 << 14
_SUBSEGMENT_WINDOWS = 4
_POSITION_MASK = np.uint64((1 << 24) - 1)
# Odd multipliers with well-mixed bits, taken from SplitMix64.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

MIN_WINDOW, MAX_WINDOW = _WORD_BYTES, 1 << 16


def _substring_hashes(tile: bytes, window_size: int) -> np.ndarray:
    """Hash the 8, 16 or 32 bytes at every position, using the largest width that fits in half a window (minimum 8)."""
    hashes = (
        np.ndarray(len(tile) - _WORD_BYTES + 1, "<u8", tile, strides=1)
        * _MULTIPLIERS[0]
    )
    width = _WORD_BYTES
    for multiplier in _MULTIPLIERS[1:]:
        if 2 * width <= min(window_size // 2, _MAX_ANCHOR_BYTES):
            hashes = (hashes[:-width] + (hashes ^ hashes >> 29)[width:]) * multiplier
            width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, num_windows: int) -> np.ndarray:
    """Return the minimum of each of ``num_windows`` equal-length sliding windows that together span the values."""
    width = 1
    while len(values) > num_windows:
        step = min(width, len(values) - num_windows)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def find_anchor_segments(text: bytes, window_size: int) -> Iterator[np.ndarray]:
    """Yield one array of segments per tile, with rows for anchor, first window, window count and occurrence count.

    Occurrences are the positions at which a segment's anchor was selected. A segment has more than one only in
    periodic text, and two identical windows never share an occurrence.
    """
    for tile_start in range(0, len(text) - window_size + 1, _WINDOWS_PER_TILE):
        tile = text[tile_start : tile_start + _WINDOWS_PER_TILE + window_size - 1]
        hashes = _substring_hashes(tile, window_size)
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, len(tile) - window_size + 1)
        minimizer_starts = find_run_starts(minimizers)
        anchors = hashes[minimizers[minimizer_starts] & _POSITION_MASK].view(np.int64)
        runs = np.append(find_run_starts(anchors), len(anchors))
        starts = np.append(minimizer_starts, len(minimizers))[runs]
        yield np.array(
            [
                anchors[runs[:-1]],
                tile_start + starts[:-1],
                starts[1:] - starts[:-1],
                runs[1:] - runs[:-1],
            ]
        )


def split_segment(segment: bytes, window_size: int) -> Iterator[tuple[int, int, bytes]]:
    """Split a segment into subsegments, yielding the first window, window count and key of each.

    The key covers all but three bytes of every window in its subsegment. The anchor's offset within a window
    determines which bytes are omitted, so identical windows still get identical keys.
    """
    hashes = _substring_hashes(segment[:window_size], window_size)
    anchor_offset = (hashes & ~_POSITION_MASK).argmin()
    anchor = segment[anchor_offset : anchor_offset + window_size - len(hashes) + 1]
    first = 0
    num_windows = len(segment) - window_size + 1
    while first < num_windows:
        last = first + (segment.index(anchor, first) - first) % _SUBSEGMENT_WINDOWS
        yield first, min(last + 1, num_windows) - first, segment[
            last : last + window_size - _SUBSEGMENT_WINDOWS + 1
        ]
        first = last + 1
