"""Order-preserving packing of documents into training sequences using dynamic programming.

The sorted corpus is split at document boundaries into equal-sized ranges, and the texts are shuffled by range. Each
task tokenises a block of a few megabytes at a time and chooses the cuts that minimise padding plus a penalty for each
cut inside a document. Only the last sequence of a block (about 1 in 400) is underfilled because the input runs out.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from skyledger.llm.encoding import Encoder
from skyledger.llm.ordering import find_range_index, compute_range_boundaries
from skyledger.llm.tables import (
    KEY_COLUMNS,
    with_row_key,
    get_max_copies,
    explode_copies,
    broadcast_with_classes,
    staged,
)
from skyledger.llm.text import null_to_empty

_ORDER = ["copy", *KEY_COLUMNS]
# A fixed per-row overhead limits the number of rows in a block of empty texts.
_ROW_OVERHEAD_BYTES = 16
_SEQUENCES_PER_RANGE = 1 << 40
_INT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
    "copy",
]
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties express the cost of a cut in padding tokens.

    A sentence longer than ``stride`` tokens may also be cut every ``stride`` tokens, at ``mid_sentence_penalty``.
    """

    end_id: int
    length: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    stride: int = 64
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if min(self.length, self.stride, self.block_bytes) < 1:
            raise ValueError("length, stride and block_bytes must be positive")


def find_candidate_cuts(
    doc_ends: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted token offsets where a sequence may start or end, and the penalty for each."""
    boundaries = np.sort(np.concatenate([[0], sentence_ends, doc_ends]))
    boundaries = boundaries[changes(boundaries)]
    stride = min(config.stride, config.length)
    cut_counts = (np.diff(boundaries) - 1) // stride
    stride_cuts = np.repeat(boundaries[:-1], cut_counts) + stride * concat_ranges(
        np.ones_like(cut_counts), cut_counts
    )
    offsets = np.sort(np.concatenate([boundaries, stride_cuts]))
    penalties = np.full(len(offsets), config.sentence_penalty)
    penalties[np.searchsorted(offsets, stride_cuts)] = config.mid_sentence_penalty
    penalties[np.searchsorted(offsets, doc_ends)] = 0
    return offsets, penalties


def find_min_cost_cuts(
    offsets: list[int], penalties: list[int], sequence_length: int
) -> list[int]:
    """Return the cut offsets that minimise padding plus penalties.

    The cuts include the first and last offsets and are at most ``sequence_length`` apart. Padding up to any cut is
    the sequence count times ``sequence_length`` minus the token count. Each sequence therefore adds a constant cost,
    and the best predecessor is the cheapest cut within range. A monotonic queue tracks this sliding-window minimum.
    """
    costs = [0] * len(offsets)
    predecessors = [0] * len(offsets)
    candidates = deque([0])
    for cut in range(1, len(offsets)):
        while offsets[candidates[0]] < offsets[cut] - sequence_length:
            candidates.popleft()
        predecessors[cut] = candidates[0]
        costs[cut] = cost = costs[candidates[0]] + sequence_length + penalties[cut]
        while candidates and costs[candidates[-1]] >= cost:
            candidates.pop()
        candidates.append(cut)
    best_path = [len(offsets) - 1]
    while best_path[-1]:
        best_path.append(predecessors[best_path[-1]])
    return [offsets[cut] for cut in reversed(best_path)]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks by starting byte offset, regardless of input batch boundaries."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        offsets = [0]
        for batch in batches:
            offsets = offsets[-1] + lengths_to_offsets(batch["size"].to_numpy())
            block_ids = offsets[:-1] // block_bytes
            for start, end in pairwise([*find_run_starts(block_ids), batch.num_rows]):
                yield block_ids[start], batch.slice(start, end - start)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def _pack_block(
    block: pa.RecordBatch,
    first_sequence_id: int,
    encoder: Encoder,
    config: PackingConfig,
) -> pa.RecordBatch:
    token_ids, text_ends = encoder.encode(block["text"])
    sentence_ends = (
        np.flatnonzero(np.insert(encoder.ends_sentence[token_ids], text_ends, False))
        + 1
    )
    token_ids = np.insert(token_ids, text_ends, config.end_id)
    doc_bounds = np.append(0, text_ends) + np.arange(len(text_ends) + 1)

    offsets, penalties = find_candidate_cuts(doc_bounds[1:], sentence_ends, config)
    cuts = np.array(
        find_min_cost_cuts(offsets.tolist(), penalties.tolist(), config.length)
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    piece_starts = piece_bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_starts, side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    pieces = {
        "doc_id": block["doc_id"].take(doc_idx),
        "start": piece_starts - doc_bounds[doc_idx],
        "length": np.diff(piece_bounds),
        "ids_crc32": [
            zlib.crc32(token_ids[start:end]) for start, end in pairwise(piece_bounds)
        ],
        "doc_tokens": np.diff(doc_bounds)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": piece_starts - cuts[sequence_idx],
        "copy": block["copy"].take(doc_idx),
        "ids": pa.ListArray.from_arrays(piece_bounds, token_ids.view("<i4")),
    }
    return pa.record_batch(pieces, _PIECE_SCHEMA)


def _estimate_row_bytes() -> Column:
    return (
        F.octet_length(null_to_empty("text")).cast("long") + _ROW_OVERHEAD_BYTES
    ).alias("size")


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Each document is tokenised in full and terminated with the end id. A piece holds ``length`` token ``ids``,
    beginning at ``start`` of the document's ``doc_tokens`` tokens, and their checksum ``ids_crc32``. It is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids increase with document ids, have gaps between ranges and do
    not depend on the input partitioning. A text longer than one sequence continues in the following sequences.

    A null or empty text produces only the end id. Null ids sort last, and a text hash breaks ties between equal ids.
    Duplicate rows are packed once per ``copy``, with all first copies before all second copies, like epochs. Other
    columns are ignored, and empty input returns no rows.
    """
    keyed_df = with_row_key(
        docs_df.select(F.col("doc_id").cast("long"), "text")
    ).select(*KEY_COLUMNS, "row.*")
    copy_count = F.count("*").alias("copies")
    counts_df = staged(
        keyed_df.groupBy(*KEY_COLUMNS, _estimate_row_bytes()).agg(copy_count)
    )
    boundaries = compute_range_boundaries(
        explode_copies(counts_df), _ORDER, F.col("size"), config.block_bytes
    )
    if (max_copies := get_max_copies(counts_df)) > 1:
        copies_df = explode_copies(
            keyed_df.groupBy(keyed_df.columns).agg(copy_count), max_copies
        )
    else:
        copies_df = keyed_df.withColumn("copy", F.lit(0).cast("long"))
    encoder = broadcast_with_classes(docs_df.sparkSession, Encoder(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for block in _iter_blocks(batches, config.block_bytes):
            next_sequence_id = max(
                next_sequence_id, block["range"][0].as_py() * _SEQUENCES_PER_RANGE
            )
            pieces = _pack_block(block, next_sequence_id, encoder.value, config)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return (
        copies_df.select(
            find_range_index(_ORDER, boundaries).alias("range"),
            *_ORDER,
            "doc_id",
            "text",
            _estimate_row_bytes(),
        )
        .repartitionById(max(len(boundaries), 1), "range")
        .sortWithinPartitions(*_ORDER)
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``input_ids``, ``n_tokens`` and piece ``offsets``."""
    padding = F.array_repeat(
        F.lit(pad_id), (sequence_length - F.col("n_tokens")).cast("int")
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .withColumns(
            {
                "input_ids": F.concat(F.flatten("pieces.ids"), padding),
                "offsets": F.col("pieces.offset"),
            }
        )
        .select("sequence_id", "input_ids", "n_tokens", "offsets")
    )
