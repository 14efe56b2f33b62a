import math
from collections import Counter

import pytest

from skyledger.llm.mixing import (
    MixtureConfig,
    choose_temperature,
    mix_sources,
    build_mixing_schedule,
)
from tests.compare import collect_dicts, values
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

SIZES = {1_000_000: 1, 10_000: 3, 100: 2}
MIXTURE = MixtureConfig(min_entropy=0.95, block_tokens=100)
ROWS = [
    (
        n,
        generate_text(n, 5 + n % 20),
        "web" if n < 600 else "books" if n < 700 else None,
    )
    for n in range(760)
]


def compute_weights(temperature):
    return [
        size**temperature.exponent / temperature.normaliser
        for size, n in SIZES.items()
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def schedule(spark):
    return sorted(
        collect_dicts(build_mixing_schedule(make_documents_df(spark, ROWS), MIXTURE)),
        key=lambda sample: sample["position"],
    )


def test_exponent_achieves_target_entropy():
    weights = compute_weights(
        choose_temperature(SIZES, MixtureConfig(min_entropy=0.8, max_epochs=math.inf))
    )
    assert sum(weights) == pytest.approx(1)
    assert -sum(weight * math.log(weight) for weight in weights) == pytest.approx(
        0.8 * math.log(6)
    )


def test_max_epochs_overrides_min_entropy():
    temperature = choose_temperature(SIZES, MixtureConfig(min_entropy=1, max_epochs=3))
    assert compute_weights(temperature)[-1] * temperature.budget / 100 == pytest.approx(
        3
    )


def test_balanced_sources_keep_original_proportions():
    assert [
        choose_temperature(sizes, MixtureConfig()).exponent
        for sizes in ({100: 1}, {99: 4, 101: 4})
    ] == [1, 1]


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="cannot fill"):
        choose_temperature({10: 2}, MixtureConfig(max_epochs=2, budget=41))


def test_each_source_meets_token_quota_within_half_a_document(schedule):
    source_tokens = Counter()
    for _, text, source in ROWS:
        source_tokens[source] += len(text.split()) + 1
    exponent = schedule[0]["exponent"]
    assert 0 < exponent < 1
    for source, n_tokens in source_tokens.items():
        samples = [sample for sample in schedule if sample["source"] == source]
        weight = n_tokens**exponent / sum(
            size**exponent for size in source_tokens.values()
        )
        assert samples[0]["weight"] == pytest.approx(weight)
        assert sum(sample["n_tokens"] for sample in samples) == pytest.approx(
            weight * source_tokens.total(), abs=13
        )


def test_documents_repeat_only_after_source_is_exhausted(schedule):
    sample_counts = Counter(sample["doc_id"] for sample in schedule)
    for source in ("web", "books", None):
        counts = [
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        epochs = [sample["epoch"] for sample in schedule if sample["source"] == source]
        assert max(counts) - min(counts) == 1
        assert epochs == sorted(epochs)


def test_schedule_permutes_blocks_per_epoch_and_interleaves_sources(schedule):
    assert [sample["position"] for sample in schedule] == list(range(len(schedule)))
    first, second = (
        [s["block"] for s in schedule if s["source"] is None and s["epoch"] == epoch]
        for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)
    prefix = schedule[: len(schedule) // 3]
    web_samples = [sample for sample in prefix if sample["source"] == "web"]
    web_share = sum(sample["n_tokens"] for sample in web_samples) / sum(
        sample["n_tokens"] for sample in prefix
    )
    assert web_share == pytest.approx(web_samples[0]["weight"], abs=0.04)


def test_schedule_is_independent_of_partitioning(spark, schedule, many_partitions):
    repartitioned_schedule = collect_dicts(
        build_mixing_schedule(
            make_documents_df(spark, ROWS[::-1], partitions=7), MIXTURE
        )
    )
    assert sort_rows(repartitioned_schedule) == sort_rows(schedule)


def test_two_epochs_emit_each_edge_case_row_twice(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 100_000))]
    docs_df = make_documents_df(spark, rows)
    total_tokens = sum(len((text or "").encode().split()) + 1 for _, text in rows)
    mixed_df = mix_sources(docs_df, MixtureConfig(budget=2 * total_tokens))
    assert collect_sorted_tuples(mixed_df.drop("position")) == sort_rows(
        2 * collect_sorted_tuples(docs_df)
    )
    assert values(mixed_df, "position") == list(range(2 * len(rows)))


def test_empty_input_returns_no_rows(spark):
    assert build_mixing_schedule(make_documents_df(spark, [])).count() == 0
