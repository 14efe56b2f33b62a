import random
import re
from itertools import combinations

import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_pairs,
    assign_simhash_groups,
)
from tests.compare import values
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(rows):
    fingerprints = [compute_simhash((text or "").encode()) for _, text in rows]
    groups = {bits: {bits} for bits in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [(doc_id, bits) for (doc_id, _), bits in zip(rows, fingerprints)]
    return sort_rows(
        (
            doc_id,
            f"{bits:016x}",
            min(
                (i for i, b in doc_fingerprints if b in groups[bits] and i is not None),
                default=None,
            ),
        )
        for doc_id, bits in doc_fingerprints
    )


def make_near_duplicate_chain():
    """Build texts that each differ from the previous by one word, so the first and last match only transitively."""
    words = generate_text(1, 1500).split()
    return [(60 - step, " ".join(["edit"] * step + words[step:])) for step in range(60)]


def test_simhash_is_bitwise_majority_of_shingle_hashes():
    for text in [
        *(text for _, text in make_edge_case_rows()),
        "a b c",
        "a b c d",
        "A a A a A",
        generate_text(3, 52_000),
    ]:
        assert compute_simhash((text or "").encode()) == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(0)
    bit_masks = [1, 2, 1 << 31, 1 << 32, 1 << 62, -1 << 63]
    fingerprints = [
        base ^ sum(rng.sample(bit_masks, rng.randrange(5)))
        for base in (0, -1, 12345 << 20)
        for _ in range(25)
    ]
    expected = [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame([(bits,) for bits in fingerprints], "bits long"), distance
    )
    assert values(pairs_df, "a", "b") == expected


def test_groups_match_reference(spark, many_partitions):
    rows = [
        *make_near_duplicate_chain(),
        *((doc_id, "the same short text") for doc_id in range(100, 400)),
        *make_edge_case_rows(),
    ]
    expected = reference_clusters(rows)
    assert len({bits for _, bits, component in expected if component == 1}) > 2
    assert (
        collect_sorted_tuples(assign_simhash_groups(make_documents_df(spark, rows)))
        == expected
    )


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    rows = [*make_near_duplicate_chain(), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(collect_sorted_tuples(deduped_df)) <= set(collect_sorted_tuples(docs_df))
    # Two dissimilar texts share doc_id 9008, so that ID labels two separate groups.
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        [(9008,), *{(component,) for _, _, component in reference_clusters(rows)}]
    )


def test_simhash_groups_query_matches_reference(spark, data_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.simhash_groups(spark, data_dir)
    ) == reference_clusters(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_simhash_groups(make_documents_df(spark, [])).count() == 0
