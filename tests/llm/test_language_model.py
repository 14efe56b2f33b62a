import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from skyledger.llm import gru, language_model, queries
from skyledger.llm.language_model import fit_language_model, score_documents
from tests.compare import collect_dicts, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

TRAINING_ROWS = [
    *((n, generate_text(n, 300, 2000)) for n in range(60)),
    *make_edge_case_rows(),
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_base_scores(rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), len(freqs) - freqs.count(0), sum(
            math.log10((count + 1) / total) for count in freqs
        )


def assert_base_scores(scored_df, rows, training_rows):
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    for row, expected in zip(
        actual,
        sorted(reference_base_scores(rows, training_rows), key=repr),
        strict=True,
    ):
        assert row == (*expected[:-1], pytest.approx(expected[-1], rel=1e-9))


@pytest.fixture
def network():
    template = gru.Network(5, 3)
    return template.with_weights(
        np.random.default_rng(0).normal(0, 0.5, len(template.flat))
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), broadcast_words=0
    )


def test_hidden_state_persists_across_windows_and_resets_at_end_symbol(network):
    symbols = np.random.default_rng(1).integers(1, gru.NUM_SYMBOLS, 4 * gru.WINDOW)
    symbols[[0, 30]] = gru.END_SYMBOL
    expected = []
    for symbol, target in zip(symbols, symbols[1:]):
        if symbol == gru.END_SYMBOL:
            state = np.zeros(5)
        update, reset = np.split(
            1
            / (
                1 + np.exp(-2 * network.gates @ [*state, *network.embedding[symbol], 1])
            ),
            2,
        )
        candidate = np.tanh(
            network.candidate @ [*reset * state, *network.embedding[symbol], 1]
        )
        state = (1 - update) * state + update * candidate
        group, member = divmod(target, gru.MEMBERS)
        classes = np.exp(network.classes @ [*state, 1])
        members = np.exp(network.members[group] @ [*state, 1])
        expected.append(
            math.log(classes[group] / classes.sum() * members[member] / members.sum())
        )
    assert gru.log_probabilities(network, symbols[:, None])[:, 0] == pytest.approx(
        expected
    )


def test_next_symbol_probabilities_sum_to_one(network):
    batch = np.array(
        [
            [gru.END_SYMBOL, 5, 900, next_symbol]
            for next_symbol in range(gru.NUM_SYMBOLS)
        ]
    ).T
    assert np.exp(gru.log_probabilities(network, batch)[-1]).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "matrix", ["embedding", "gates", "candidate", "classes", "members"]
)
def test_gradients_match_finite_differences(network, matrix):
    rng = np.random.default_rng(2)
    batch = rng.choice([gru.END_SYMBOL, 1, 2, 40, 500, 1023], (gru.WINDOW + 1, 3))
    (gradient,) = gru.iter_gradients(network, batch)
    delta = network.with_weights(np.zeros_like(network.flat))
    getattr(delta, matrix)[:] = rng.normal(0, 1e-6, getattr(delta, matrix).shape)
    perturbed = (
        network.with_weights(network.flat + sign * delta.flat) for sign in (1, -1)
    )
    loss_plus, loss_minus = (
        -gru.log_probabilities(variant, batch).mean() for variant in perturbed
    )
    assert gradient @ delta.flat == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-5
    )


def test_counts_and_base_scores_match_reference(spark, model, many_partitions):
    rows = [
        *TRAINING_ROWS,
        (100, generate_text(100, 30_000)),
        (101, "UNSEEN " * 500 + "y" * 9000),
    ]
    scored_df = score_documents(make_documents_df(spark, rows), model)
    assert_base_scores(scored_df, rows, TRAINING_ROWS)
    assert all(-math.inf < score < 0 for score in values(scored_df, "score"))


def test_score_is_independent_of_other_documents(spark, model):
    scores = dict(
        values(
            score_documents(make_documents_df(spark, TRAINING_ROWS[:60]), model),
            "doc_id",
            "score",
        )
    )
    assert values(
        score_documents(make_documents_df(spark, TRAINING_ROWS[7:8]), model), "score"
    ) == pytest.approx([scores[7]])


def test_untrained_network_matches_unigram_model(spark, model):
    untrained = replace(
        model, network=gru.Network.from_masses(model.masses, 4, 4, seed=0)
    )
    # Adjust for the model reserving counts for more than one out-of-vocabulary word.
    per_token_offset = math.log10(
        (model.vocabulary.tokens + model.vocabulary.distinct + 1) / model.masses.sum()
    )
    for row in collect_dicts(
        score_documents(
            make_documents_df(spark, [*TRAINING_ROWS, (100, "never seen")]), untrained
        )
    ):
        assert row["score"] == pytest.approx(
            row["base_score"] + row["n_tokens"] * per_token_offset, rel=1e-5
        )


@pytest.mark.parametrize(
    "shard_tokens", [5000, 10**9], ids=["four shards", "one shard"]
)
def test_weights_are_independent_of_partitioning_row_order_and_batch_size(
    spark, monkeypatch, request, shard_tokens
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 10_000)
    baseline_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, partitions=1)
    )
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, "4")
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    repartitioned_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS[::-1], partitions=5)
    )
    assert (
        np.abs(baseline_model.network.flat - repartitioned_model.network.flat).max()
        == 0
    )


def test_model_learns_word_order(spark):
    cycle = "one two three four five six seven".split()
    trained = fit_language_model(
        make_documents_df(
            spark, [(n, " ".join(cycle * (5 + n % 50))) for n in range(300)]
        )
    )
    eval_df = make_documents_df(
        spark, [(1, " ".join(cycle * 3)), (2, " ".join(cycle[::-1] * 3))]
    )
    (_, base_score, forward_score), (_, _, reversed_score) = values(
        score_documents(eval_df, trained), "doc_id", "base_score", "score"
    )
    assert forward_score > base_score + 5 and reversed_score < base_score


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_df = queries.recurrent_lm_scores(spark, data_dir)
    assert_base_scores(scored_df, rows, training_rows)
    held_out = collect_dicts(scored_df.filter("held_out"))
    assert len(held_out) == len(rows) - len(training_rows)
    assert held_out[0]["train_tokens"] == sum(
        len(tokenize(text)) for _, text in training_rows
    )
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.2 * sum(
        row["n_tokens"] for row in held_out
    )


def test_empty_input_returns_untrained_model_and_no_scores(spark):
    untrained = fit_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), untrained).count() == 0
    assert_base_scores(
        score_documents(make_documents_df(spark, make_edge_case_rows()), untrained),
        make_edge_case_rows(),
        [],
    )
