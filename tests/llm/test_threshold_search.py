import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.definitions import load_sql_definition
from skyledger.llm import queries
from skyledger.llm.threshold_search import (
    SortedLists,
    quantise_vector,
    threshold_top_k,
    find_top_inner_products,
)
from tests.compare import assert_df_equal, get_explain_plan, run_sql, values


def reference_search(query_rows, stored, k):
    results = []
    for query_id, query in query_rows:
        products = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in stored
            if vec_id != query_id
        ]
        top_k = sorted(
            (-max(min(product, 2**63 - 1), -(2**63)), vec_id)
            for product, vec_id in products
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 999),
    st.integers(1, 60),
    st.integers(0, 4),
    st.integers(1, 6),
    st.sampled_from([1, 9, 2**40]),
)
def test_early_termination_preserves_top_k_and_ties(
    seed, n_vectors, n_dims, k, max_abs
):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (n_vectors, n_dims)
    )
    hits, _ = threshold_top_k(
        SortedLists(vectors, np.arange(n_vectors)),
        vectors[:3],
        np.arange(n_vectors)[:3],
        k,
    )
    vector_rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_search(
            vector_rows[:3], vector_rows, k
        )
    ]
    assert list(zip(hits.query, hits.candidate, hits.score)) == expected


def test_prunes_most_vectors_when_upper_bound_drops_quickly():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    _, n_scored = threshold_top_k(
        SortedLists(vectors, np.arange(len(vectors))),
        np.array([[3, -2]]),
        np.array([-1]),
        5,
    )
    assert n_scored < len(vectors) / 10


def test_merged_shard_and_block_results_match_reference(spark, many_partitions):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (150, 4)).tolist()))
    rows += [
        *((n, [1, 1, 1, 1]) for n in range(150, 230)),
        (300, []),
        (301, [9]),
        (302, [2**62] * 5),
    ]
    edge_case_rows = [(400, None), (None, [9, 9, 9, 9]), rows[-1]]
    vectors_df = spark.createDataFrame(
        rows + edge_case_rows, "vec_id long, vector array<long>"
    ).withColumn("shard", F.lit("extra"))
    top_k_df = find_top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"),
        vectors_df,
        5,
        shard_rows=40,
        block_queries=30,
    )
    assert values(top_k_df, *top_k_df.columns) == reference_search(
        [row for row in rows if row[0] % 2 == 0], rows, 5
    )
    assert "Join" not in get_explain_plan(top_k_df)


def test_quantise_vector_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        None,
        [],
        [1e30],
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(embeddings)), "n int, embedding array<float>"
    )
    actual = [
        vector
        for _, vector in values(embeddings_df, "n", quantise_vector("embedding", 256))
    ]
    assert actual == [[128, -1, 255], None, None, None, None, [], [2**63 - 1]]


def test_nearest_vectors_query_matches_sql_definition(spark, data_dir):
    assert_df_equal(
        queries.nearest_vectors(spark, data_dir),
        run_sql(data_dir, load_sql_definition("nearest_vectors")),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = spark.createDataFrame([(1, [1])], "vec_id long, vector array<long>")
    assert (
        find_top_inner_products(df, df.limit(0), 5).count()
        == find_top_inner_products(df.limit(0), df, 5).count()
        == 0
    )
