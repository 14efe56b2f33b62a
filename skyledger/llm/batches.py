"""Small helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most that much ``text`` plus one row, which bounds a task's memory."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + 1
            )
            chunks = -(-sizes.sum() // chunk_bytes)
            firsts = find_run_starts((np.cumsum(sizes) - sizes) * chunks // sizes.sum())
            for first, end in pairwise([*firsts, batch.num_rows]):
                yield batch.slice(first, end - first)


def iter_deterministic_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """As ``text_chunks``, but the cuts follow from the texts alone, wherever the batches end."""

    def numbered_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        before = 0
        for batch in batches:
            offsets = before + lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
            )
            numbers = offsets[:-1] // chunk_bytes
            before = offsets[-1]
            for first, end in pairwise([*find_run_starts(numbers), batch.num_rows]):
                yield numbers[first], batch.slice(first, end - first)

    for _, run in groupby(numbered_slices(), itemgetter(0)):
        yield from pa.Table.from_batches(
            map(itemgetter(1), run)
        ).combine_chunks().to_batches()


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))


def iter_row_groups(
    batches: Iterable[pa.RecordBatch], key: str, *columns: str
) -> Iterator[Iterator[tuple]]:
    """The rows of each run of equal keys, wherever the batches end."""
    rows = (
        row
        for batch in batches
        for row in zip(batch[key].to_pylist(), iter_rows(batch, *columns))
    )
    return (map(itemgetter(1), run) for _, run in groupby(rows, itemgetter(0)))


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)) or [[] for _ in schema], schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each text has. Null has none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes behind an array of strings, and the offsets at which the strings start and the last one ends."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8), bounds


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before. The first does."""
    different = np.ones(len(values), bool)
    different[1:] = values[1:] != values[:-1]
    return different


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The indices at which runs of equal values start."""
    return np.flatnonzero(changes(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
