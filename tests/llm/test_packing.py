import os
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import encoding, ordering, queries
from skyledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_candidate_cuts,
    find_min_cost_cuts,
    pack_documents,
)
from tests.compare import collect_dicts
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

SMALL = PackingConfig(end_id=2, length=128, block_bytes=5000)


def assert_round_trip(pieces, rows, config):
    """Assert that the ordered sequences have no gaps and reconstruct each document. Return the mean fill ratio."""
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    sequence_lengths, docs = defaultdict(int), []
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        if piece["start"] == 0:
            docs.append((piece["copy"], piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["offset"], piece["start"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(docs[-1][-1]),
        )
        assert (piece["length"], piece["ids_crc32"]) == (
            len(piece["ids"]),
            zlib.crc32(np.array(piece["ids"], "<u4")),
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        docs[-1][-1].extend(piece["ids"])
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sort_rows(doc[1:] for doc in docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )
    sort_keys = [doc[:2] for doc in docs if doc[1] is not None]
    assert sort_keys == sorted(sort_keys)
    assert max(sequence_lengths.values()) <= config.length
    return sum(sequence_lengths.values()) / len(sequence_lengths) / config.length


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=40
    ),
    st.integers(10, 40),
)
def test_min_cost_cuts_match_naive_dynamic_programming(steps, length):
    offsets = list(accumulate((gap for gap, _ in steps), initial=0))
    penalty_by_offset = dict(zip(offsets, [0, *(penalty for _, penalty in steps)]))
    min_costs = {0: 0}
    for end in offsets[1:]:
        candidate_costs = [
            cost + length - (end - start)
            for start, cost in min_costs.items()
            if end - start <= length
        ]
        min_costs[end] = penalty_by_offset[end] + min(candidate_costs)
    windows = list(
        pairwise(find_min_cost_cuts(offsets, list(penalty_by_offset.values()), length))
    )
    assert (windows[0][0], windows[-1][1]) == (0, offsets[-1])
    assert all(0 < end - start <= length for start, end in windows)
    assert (
        sum(length - (end - start) + penalty_by_offset[end] for start, end in windows)
        == min_costs[offsets[-1]]
    )


def test_document_boundaries_have_no_penalty_and_only_long_sentences_can_be_split():
    offsets, penalties = find_candidate_cuts(
        np.array([70, 250]), np.array([6, 70, 200]), PackingConfig(end_id=2)
    )
    assert dict(zip(offsets[1:], penalties[1:])) == {
        6: 32,
        70: 0,
        134: 128,
        198: 128,
        200: 32,
        250: 0,
    }


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(monkeypatch, file):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    tokenizer = Tokenizer.from_file(path)
    encoder = encoding.Encoder(path)
    edge_cases = ["it's 's e ́é ΟΔΟΣ Σ", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 3000]
    edge_cases += [
        "... , a., A. é. 1. b!. c'. it's. J\u030c J\u030cx. \u0958a \u2adc 漢字。"
    ]
    assert encoder.works_by_word == file.startswith("word")
    for texts in (
        [None, ""],
        edge_cases,
        [*(text for _, text in make_edge_case_rows()), *edge_cases],
    ):
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordering, "MOST_RANGES", 13)
    rows = [
        *((n, generate_text(n, n % 50)) for n in range(200)),
        (300, "no stop " * 20_000),
        *[(7, "again")] * 99,
        *make_edge_case_rows(),
    ]
    pieces, repartitioned_pieces = (
        collect_dicts(
            pack_documents(
                make_documents_df(spark, rows, partitions),
                queries.get_tokenizer_path(),
                SMALL,
            )
        )
        for partitions in (1, 5)
    )
    assert_round_trip(pieces, rows, SMALL)
    assert sort_rows(pieces) == sort_rows(repartitioned_pieces)


def test_full_corpus_packs_with_little_padding(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = collect_dicts(
        pack_documents(docs_df, queries.get_tokenizer_path(), queries.PACKING_CONFIG)
    )
    assert (
        assert_round_trip(
            pieces,
            collect_sorted_tuples(docs_df, "doc_id", "text"),
            queries.PACKING_CONFIG,
        )
        > 0.985
    )
    without_ids = [
        {name: value for name, value in piece.items() if name != "ids"}
        for piece in pieces
    ]
    assert sort_rows(
        collect_dicts(queries.packed_pieces(spark, data_dir))
    ) == sort_rows(without_ids)


def test_sequences_are_assembled_and_padded(spark):
    pieces_df = spark.createDataFrame(
        [(0, 2, 1, [9]), (0, 0, 2, [7, 8])], ["sequence_id", "offset", "length", "ids"]
    )
    assert collect_sorted_tuples(assemble_sequences(pieces_df, 5, pad_id=0)) == [
        (0, [7, 8, 9, 0, 0], 3, [0, 2])
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.get_tokenizer_path(), SMALL
        ).count()
        == 0
    )
