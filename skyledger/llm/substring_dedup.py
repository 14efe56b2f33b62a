"""Exact substring deduplication using suffix arrays built one bucket at a time.

Shuffling every suffix would move many times the size of the corpus, so suffixes are first sharded such that those
sharing their first ``min_bytes`` bytes are colocated:

1. Deduplicate identical texts, keeping the first occurrence.
2. Split each text into segments of windows that share an anchor. If an anchor occurs only once, its windows are unique.
3. Partition the bytes of the remaining segments by anchor. To avoid skew, segments with a hot anchor are split into
   small groups of windows, each partitioned by the bytes its windows share.
4. Sort each shard's suffixes with a difference cover. Equal windows become adjacent, and only the earliest is kept.

Window hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.anchors import (
    MAX_WINDOW,
    MIN_WINDOW,
    split_segment,
    find_anchor_segments,
)
from skyledger.llm.batches import (
    changes,
    iter_row_groups,
    lengths_to_offsets,
    concat_ranges,
    iter_rows,
    iter_text_chunks,
    to_batch,
)
from skyledger.llm.difference_cover import SuffixSorter
from skyledger.llm.ordering import with_exclusive_prefix_sums
from skyledger.llm.tables import KEY_COLUMNS, content_hash, with_row_key, staged
from skyledger.llm.text import null_to_empty

MIN_BYTES = 100
CORPUS_BYTES_PER_SHARD = 1 << 20
HOT_ANCHOR_THRESHOLD = 20_000

_CHUNK_BYTES = 8 << 20
_SEGMENT_CACHE_SIZE = 300_000
_RANGE_FIELDS = [("number", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())]
_RANGE_SCHEMA = pa.schema(_RANGE_FIELDS)
# If nullable, the join would add a null check to one of the two branches reading the segments and prevent shuffle reuse.
_ANCHOR_FIELD = pa.field("anchor", pa.int64(), nullable=False)
_ANCHOR_SEGMENT_SCHEMA = pa.schema(
    [_ANCHOR_FIELD, ("salt", pa.int32()), ("sightings", pa.int32()), *_RANGE_FIELDS]
)
_SHARD_SEGMENT_SCHEMA = pa.schema(
    [("shard", pa.int64()), *_RANGE_FIELDS, ("segment", pa.binary())]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_bytes", pa.int64()),
        ("spans", _SPANS_TYPE),
        ("kept", pa.binary()),
    ]
)

Batches = Iterator[pa.RecordBatch]


def _map_in_arrow(
    df: DataFrame, schema: pa.Schema, func: Callable, **kwargs
) -> DataFrame:
    return df.mapInArrow(partial(func, **kwargs), from_arrow_schema(schema))


def _index_distinct_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return each distinct text's first key and corpus-order ``number``, plus the total bytes of distinct text."""
    distinct_docs = staged(
        texts.groupBy(*content_hash("text"))
        .agg(
            F.min(F.struct(*KEY_COLUMNS, F.octet_length("text").alias("size"))).alias(
                "first"
            )
        )
        .select("first.*")
    )
    doc_index = staged(
        with_exclusive_prefix_sums(
            distinct_docs.select(*KEY_COLUMNS), KEY_COLUMNS, number=F.lit(1)
        )
    )
    return doc_index, distinct_docs.agg(F.sum("size")).first()[0] or 0


def _iter_distinct_texts(chunk: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over ``(number, text, *columns)`` tuples, skipping consecutive duplicate rows."""
    return iter_rows(
        chunk.filter(changes(chunk["number"].to_numpy())), "number", "text", *columns
    )


def _emit_anchor_segments(batches: Batches, window: int) -> Batches:
    """Yield each segment with its anchor's count in the chunk. Only the first per anchor and chunk has salt 0."""
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        tiles = [
            (doc_number, tile)
            for doc_number, text in _iter_distinct_texts(chunk)
            for tile in find_anchor_segments(text, window)
        ]
        if not tiles:
            continue
        doc_numbers = np.repeat(
            [doc_number for doc_number, _ in tiles],
            [tile.shape[1] for _, tile in tiles],
        )
        anchors, starts, window_counts, occurrences = np.concatenate(
            [tile for _, tile in tiles], axis=1
        )
        _, first_indices, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        salts = np.arange(len(anchors)) - first_indices[inverse]
        chunk_occurrences = np.bincount(inverse, occurrences).astype(np.int32)[inverse]
        yield pa.record_batch(
            [anchors, salts, chunk_occurrences, doc_numbers, starts, window_counts],
            _ANCHOR_SEGMENT_SCHEMA,
        )


def _find_candidate_segments(
    anchor_segments: DataFrame, shards: int, crowded_sightings: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with the anchor's ``shard`` (null for hot anchors)."""
    # Ordering by the range columns stops them being pruned from either branch below, so both reuse one shuffle.
    anchor_window = Window.partitionBy("anchor", "salt").orderBy(*_RANGE_SCHEMA.names)
    total = F.sum("sightings").over(
        anchor_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_totals = anchor_segments.withColumn("total", total)
    hot_anchors = with_totals.where(F.col("total") > crowded_sightings).select(
        "anchor", F.lit(True).alias("crowded")
    )
    shard = F.when(
        F.col("crowded").isNull(), F.pmod(F.xxhash64("anchor"), F.lit(shards))
    ).alias("shard")
    return (
        with_totals.where(F.col("total") > 1)
        .join(hot_anchors.distinct(), "anchor", "left")
        .select(*_RANGE_SCHEMA.names, shard)
    )


def _collect_per_document(df: DataFrame, doc_index: DataFrame) -> DataFrame:
    """Collect each indexed document's distinct rows into per-column arrays sorted by ``first``, or null if it has none."""
    value_columns = df.drop("number").columns
    sorted_structs = F.sort_array(F.collect_set(F.struct(*value_columns)))
    collected = (
        df.repartition("number").groupBy("number").agg(sorted_structs.alias("all"))
    )
    arrays = collected.select(
        "number", *(F.col("all")[name].alias(name) for name in value_columns)
    )
    return doc_index.join(arrays.hint("merge"), "number", "left")


def _extract_segments(batches: Batches, window: int, shards: int) -> Batches:
    """Yield each candidate segment's bytes and shard. Duplicates of cached segments omit the bytes and can use any shard."""
    first_seen: dict[bytes, tuple[int, int]] = {}

    def route_segment(
        doc_number: int,
        start: int,
        window_count: int,
        shard: int | None,
        segment: bytes,
    ) -> Iterator[tuple]:
        if first_seen.setdefault(segment, (doc_number, start)) < (doc_number, start):
            yield doc_number % shards, doc_number, start, window_count, None
        elif shard is not None:
            yield shard, doc_number, start, window_count, segment
        else:
            for offset, count, shared_bytes in split_segment(segment, window):
                subsegment = segment[offset : offset + count + window - 1]
                yield from route_segment(
                    doc_number,
                    start + offset,
                    count,
                    xxhash.xxh64_intdigest(shared_bytes) % shards,
                    subsegment,
                )

    for chunk in iter_text_chunks(batches, _CHUNK_BYTES // 8):
        if len(first_seen) > _SEGMENT_CACHE_SIZE:
            first_seen.clear()
        segments = []
        for doc_number, text, *candidates in _iter_distinct_texts(
            chunk, "first", "windows", "shard"
        ):
            for start, window_count, shard in zip(*candidates):
                segments += route_segment(
                    doc_number,
                    start,
                    window_count,
                    shard,
                    text[start : start + window_count + window - 1],
                )
        yield to_batch(segments, _SHARD_SEGMENT_SCHEMA)


def _find_duplicate_windows(
    first_seen: dict[bytes, tuple[int, int]], window: int
) -> pa.RecordBatch:
    """Return the ranges of windows that duplicate an earlier window. Segments must be distinct and in corpus order."""
    lengths = np.fromiter(map(len, first_seen), np.int64, len(first_seen))
    offsets = lengths_to_offsets(lengths)
    sorter = SuffixSorter(b"".join(first_seen))
    is_duplicate = np.zeros(offsets[-1], bool)
    for bucket in sorter.buckets(concat_ranges(offsets[:-1], lengths - window + 1)):
        is_duplicate[bucket] = True
        is_duplicate[
            np.minimum.reduceat(
                bucket, np.flatnonzero(changes(sorter.strings(bucket, window)))
            )
        ] = False
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    doc_numbers, segment_starts = np.array(list(first_seen.values()))[segment_indices].T
    return pa.record_batch(
        [
            doc_numbers,
            segment_starts + starts - offsets[segment_indices],
            ends - starts,
        ],
        _RANGE_SCHEMA,
    )


def _find_shard_duplicates(batches: Batches, window: int) -> Batches:
    """Yield the duplicate window ranges in each shard. Only the first copy of a segment is buffered and sorted."""
    for rows in iter_row_groups(batches, "shard", *_RANGE_SCHEMA.names, "segment"):
        first_seen, duplicates = {}, []
        for doc_number, start, window_count, segment in rows:
            if segment is None or first_seen.setdefault(
                segment, (doc_number, start)
            ) < (doc_number, start):
                duplicates.append((doc_number, start, window_count))
        yield to_batch(duplicates, _RANGE_SCHEMA)
        if first_seen:
            yield _find_duplicate_windows(first_seen, window)


def _merge_spans(
    starts: list[int], window_counts: list[int], window: int
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, count in zip(starts, window_counts):
        end = start + count + window - 1
        if spans and start <= spans[-1][1]:
            start = spans[-1][0]
            end = max(end, spans.pop()[1])
        spans.append((start, end))
    return spans


def _remove_duplicate_spans(batches: Batches, window: int) -> Batches:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        results = []
        for doc_id, text, doc_number, starts, window_counts in iter_rows(
            chunk, "doc_id", "text", *_RANGE_SCHEMA.names
        ):
            is_duplicate_doc = doc_number is None and len(text) >= window
            spans = (
                [(0, len(text))]
                if is_duplicate_doc
                else _merge_spans(starts or [], window_counts or [], window)
            )
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span),
                len(text),
            ]
            retained_bytes = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            results.append((doc_id, len(text), spans, retained_bytes))
        yield to_batch(results, _RESULT_SCHEMA)


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    corpus_bytes_per_shard: int = CORPUS_BYTES_PER_SHARD,
    crowded_sightings: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed duplicate ``spans`` (``start``, ``end``) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier in the same document
    or in one with a smaller id. Matches are computed on the original input, may overlap and never cross documents. A
    span may end mid-character, so ``kept`` is binary. ``corpus_bytes_per_shard`` and ``crowded_sightings`` (the hot
    anchor threshold) only control task size and do not affect the result.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by a hash of the text. Rows with the
    same id and text count as one document and get the same result. Other columns are ignored. Empty input returns no rows.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between {MIN_WINDOW} and {MAX_WINDOW}")
    texts = with_row_key(docs.select(F.col("doc_id").cast("long"), "text")).select(
        *KEY_COLUMNS,
        "row.doc_id",
        null_to_empty("row.text").cast("binary").alias("text"),
    )
    doc_index, corpus_bytes = _index_distinct_texts(texts)
    shards = corpus_bytes // corpus_bytes_per_shard + 1

    def join_texts(per_document_df: DataFrame, how: str = "inner") -> DataFrame:
        # All three joins reuse one shuffle of the texts. The sort also keeps chunking deterministic across task retries.
        return texts.join(per_document_df.hint("merge"), KEY_COLUMNS, how)

    anchor_segments = _map_in_arrow(
        join_texts(doc_index),
        _ANCHOR_SEGMENT_SCHEMA,
        _emit_anchor_segments,
        window=min_bytes,
    )
    candidates = _collect_per_document(
        _find_candidate_segments(anchor_segments, shards, crowded_sightings), doc_index
    ).where(F.col("first").isNotNull())
    segments = _map_in_arrow(
        join_texts(candidates),
        _SHARD_SEGMENT_SCHEMA,
        _extract_segments,
        window=min_bytes,
        shards=shards,
    )
    by_shard = segments.repartition("shard").sortWithinPartitions(
        "shard", "number", "first"
    )
    duplicate_ranges = _collect_per_document(
        _map_in_arrow(
            by_shard, _RANGE_SCHEMA, _find_shard_duplicates, window=min_bytes
        ),
        doc_index,
    )
    return _map_in_arrow(
        join_texts(duplicate_ranges, "left"),
        _RESULT_SCHEMA,
        _remove_duplicate_spans,
        window=min_bytes,
    )
