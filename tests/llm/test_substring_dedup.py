import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.anchors import split_segment, find_anchor_segments
from skyledger.llm.difference_cover import COVER, PERIOD, SuffixSorter
from skyledger.llm.substring_dedup import dedup_substrings
from tests.compare import get_explain_plan, collect_dicts
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

PERIODIC_TEXTS = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"abc\xff", b"\0\0a"]), st.integers(0, 150)
    ),
    max_size=5,
).map(lambda parts: b"".join(pattern * repeats for pattern, repeats in parts))


def reference_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(b for b, removed in zip(data, removal_mask) if not removed),
        )
    return sort_rows(results[row] for row in rows)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    PERIODIC_TEXTS | st.binary(max_size=300),
    st.sampled_from([1, 40, 9999]),
    st.integers(1, 3),
)
def test_concatenated_buckets_are_in_suffix_order(text, bucket_size, step):
    buckets = SuffixSorter(text, bucket_size).buckets(np.arange(0, len(text), step))
    expected = sorted(range(0, len(text), step), key=lambda start: text[start:])
    assert [start for bucket in buckets for start in bucket] == expected


@pytest.mark.parametrize("window", [8, 40, 100])
def test_segments_cover_each_window_once_and_identical_windows_share_an_anchor(window):
    text = (generate_text(1, 3000) + "z" * 500 + generate_text(1, 2000)).encode()
    anchors, segment_starts, window_counts, _ = np.concatenate(
        list(find_anchor_segments(text, window)), axis=1
    )
    assert [*segment_starts, len(text) - window + 1] == [0, *np.cumsum(window_counts)]
    anchor_by_window = {}
    for start, anchor in enumerate(np.repeat(anchors, window_counts)):
        assert (
            anchor_by_window.setdefault(text[start : start + window], anchor) == anchor
        )


@settings(deadline=None)
@given(PERIODIC_TEXTS, st.sampled_from([8, 40, 100]))
def test_identical_windows_share_a_key_after_segment_split(periodic_text, window):
    passage = generate_text(1, 40).encode()
    text = periodic_text + passage + periodic_text[3:] + passage[5:] + passage[:-7]
    key_by_window = {}
    covered = []
    for _, segment_start, n_windows, _ in np.concatenate(
        list(find_anchor_segments(text, window)), axis=1
    ).T:
        for offset, count, key in split_segment(
            text[segment_start : segment_start + n_windows + window - 1], window
        ):
            starts = range(segment_start + offset, segment_start + offset + count)
            assert all(
                key_by_window.setdefault(text[pos : pos + window], key) == key
                for pos in starts
            )
            covered += starts
    assert covered == list(range(len(text) - window + 1))


@pytest.mark.parametrize(("window", "crowded"), [(100, 20_000), (100, 3), (12, 10)])
def test_removed_bytes_match_reference(spark, many_partitions, window, crowded):
    rng = random.Random(window)
    passage = generate_text(1, 80)
    boundary_text = generate_text(2, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {passage[rng.randrange(200) : rng.randrange(200, 450)]}é",
        )
        for n in range(10, 70)
    ]
    rows += enumerate(
        [
            boundary_text,
            f"<{boundary_text[:99]}>",
            f"[{boundary_text[:100]}]",
            boundary_text[:60],
            boundary_text[60:120],
            boundary_text,
            boundary_text[:60],
        ],
        100,
    )
    rows += enumerate(
        [
            "a" * 100,
            "b" * 101,
            "😀é" * 90,
            "\0" * 300,
            generate_text(3, 9000) * 2 + " " * 40_000,
        ],
        200,
    )
    rows += [(None, passage), *[(5, passage[:300] * 2)] * 200, *make_edge_case_rows()]
    deduped_df = dedup_substrings(
        make_documents_df(spark, rows),
        window,
        corpus_bytes_per_shard=9000,
        crowded_sightings=crowded,
    )
    assert collect_sorted_tuples(deduped_df) == reference_dedup(rows, window)


def test_repeated_substrings_query_matches_reference(spark, data_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_dedup(rows, 100)
    ]
    assert collect_sorted_tuples(
        queries.repeated_substrings(spark, data_dir)
    ) == sort_rows(expected)


def test_texts_and_segments_are_each_shuffled_once(spark, data_root):
    deduped_df = dedup_substrings(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"),
        crowded_sightings=3,
    )
    assert collect_dicts(deduped_df)
    final_plan = get_explain_plan(deduped_df, "simple").partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id", final_plan)) == 1
    assert final_plan.count("MapInArrow") == 4


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(make_documents_df(spark, [])).count() == 0
