"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are partitioned into shards and queries into blocks, and each task processes one shard and one block. It
sorts the shard along each dimension and scans the lists in lockstep, from the end that scores highest for the query.
Every vector seen is scored in full. The values at the scan frontier give an upper bound on the score of any unseen
vector, so a query stops as soon as its k-th score exceeds that bound. The per-shard top-k results are then merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.batches import changes
from skyledger.llm.tables import staged

# Each vector is replicated once per partition of the other side, so equal partition sizes minimise the shuffle.
SHARD_ROWS = BLOCK_QUERIES = 32_768

_QUERIES_PER_BATCH = 128
_INT64_INFO = np.iinfo(np.int64)
_MAX_EXACT_DOUBLE_INT = 1 << 53
_HIT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, clamped to int64. Return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class Hits:
    """Parallel arrays of query row indices, candidate row indices and scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    def best(self, k: int, other: "Hits") -> tuple["Hits", np.ndarray]:
        """Merge with ``other`` and return each query's top k hits and zero-based ranks. The lower candidate index wins ties."""
        query, candidate, score = (
            np.concatenate(pair)
            for pair in zip(vars(self).values(), vars(other).values())
        )
        order = np.lexsort((candidate, ~score, query))
        positions = np.arange(len(order))
        ranks = positions - np.maximum.accumulate(
            np.where(changes(query[order]), positions, 0)
        )
        top_indices = order[ranks < k]
        return (
            Hits(query[top_indices], candidate[top_indices], score[top_indices]),
            ranks[ranks < k],
        )


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products between the rows of two integer matrices, clamped to int64."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    ]
    if max_abs[0] * max_abs[1] * left.shape[1] < _MAX_EXACT_DOUBLE_INT:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


class SortedLists:
    """A shard's vectors and their ascending ids, with row indices and values sorted along each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def met(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of the rows seen by any query after scanning to ``depth``."""
        seen = np.full(len(self.ids), depth == len(self.ids))
        seen[self.rows[-depth:, (queries >= 0).any(axis=0)]] = True
        seen[self.rows[:depth, (queries < 0).any(axis=0)]] = True
        return seen

    def bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of any row still unseen at ``depth``."""
        frontier = np.concatenate([self.values[-depth], self.values[depth - 1]])
        return _compute_inner_products(
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]),
            frontier[None, :],
        )[:, 0]


def threshold_top_k(
    sorted_lists: SortedLists, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[Hits, int]:
    """Return each query's top k candidates, excluding its own id, and the number of pairs scored.

    Queries scan the lists together, doubling the depth at each step, so that scoring is a matrix product.
    """
    hits = Hits(*(np.empty(0, np.int64) for _ in range(3)))
    kth_score = np.full(len(queries), _INT64_INFO.min)
    active = np.arange(len(queries))
    unseen = np.ones(len(sorted_lists.ids), bool)
    depth, num_scored = 0, 0
    while len(active) and unseen.any():
        depth = min(max(2 * depth, k), len(sorted_lists.ids))
        new_candidates = np.flatnonzero(
            sorted_lists.met(queries[active], depth) & unseen
        )
        unseen[new_candidates] = False
        scores = _compute_inner_products(
            queries[active], sorted_lists.vectors[new_candidates]
        )
        num_scored += scores.size

        not_self = query_ids[active, None] != sorted_lists.ids[new_candidates]
        min_score = kth_score[active]
        if len(new_candidates) >= k and (min_score == _INT64_INFO.min).any():
            min_score = np.maximum(
                min_score,
                np.partition(np.where(not_self, scores, _INT64_INFO.min), -k, axis=1)[
                    :, -k
                ],
            )
        rows, columns = np.nonzero((scores >= min_score[:, None]) & not_self)
        hits, ranks = hits.best(
            k, Hits(active[rows], new_candidates[columns], scores[rows, columns])
        )
        kth_score[hits.query[ranks == k - 1]] = hits.score[ranks == k - 1]
        # Use >= because an unseen vector that equals the k-th score could still win the tie-break.
        active = active[
            sorted_lists.bounds(queries[active], depth) >= kth_score[active]
        ]
    return hits, num_scored


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by("vec_id")
    num_dims = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (block, shard)
    )
    sorted_lists = SortedLists(
        _to_matrix(shard["vector"], num_dims), shard["vec_id"].to_numpy()
    )
    for query_batch in block.to_batches(_QUERIES_PER_BATCH):
        query_ids = query_batch["vec_id"].to_numpy()
        hits, _ = threshold_top_k(
            sorted_lists, _to_matrix(query_batch["vector"], num_dims), query_ids, k
        )
        yield pa.record_batch(
            [query_ids[hits.query], sorted_lists.ids[hits.candidate], hits.score],
            _HIT_SCHEMA,
        )


def _partition_vectors(
    vectors: DataFrame, partition_column: str, rows_per_partition: int
) -> tuple[DataFrame, Column]:
    """Return the distinct non-null rows with a hash partition id, and a column that explodes to all partition ids."""
    valid_vectors = staged(
        vectors.select(F.col("vec_id").cast("long"), "vector").dropna().distinct()
    )
    num_partitions = max(1, -(-valid_vectors.count() // rows_per_partition))
    partitioned = valid_vectors.withColumn(
        partition_column, F.pmod(F.hash("vec_id", "vector"), F.lit(num_partitions))
    )
    return partitioned, F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top k candidates for each ``query_id``, with a one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantise_vector``. A query never matches
    its own id, and ties go to the smaller id. If there are fewer than k candidates, all are returned. Shorter vectors
    are zero-padded, and scores are clamped to int64.

    Rows with a null id or vector are dropped and duplicate rows count once. Queries with the same id share one
    ranking. Other columns are ignored. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_blocks, all_block_ids = _partition_vectors(queries, "block", block_queries)
    candidate_shards, all_shard_ids = _partition_vectors(
        candidates, "shard", shard_rows
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_search_shard(block, shard, k), _HIT_SCHEMA)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        query_blocks.withColumn("shard", all_shard_ids)
        .groupBy("block", "shard")
        .cogroup(
            candidate_shards.withColumn("block", all_block_ids).groupBy(
                "block", "shard"
            )
        )
        .applyInArrow(search, from_arrow_schema(_HIT_SCHEMA))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
