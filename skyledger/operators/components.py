"""Compute the connected components of an arbitrary graph by iterative contraction.

In each pass, every task finds the components of its local edges and labels each one with its lowest-hash
node. A node that gets different labels in different tasks adds edges between those labels, which form
the much smaller graph for the next pass. High-degree nodes are contracted in the partitions that hold their edges.
The hash seed changes every few passes, so even a single long chain shrinks by a constant factor.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_eagerly

EDGES_PER_BATCH = 2_000_000
# A pass leaves star subgraphs around low-hash nodes, which the next pass fully contracts if the seed is unchanged.
_PASSES_PER_SEED = 3


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component. Nodes are indexed from 0."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(
        [edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    src, dst = np.split(np.argsort(hash_order)[node_indices], 2)
    labels = hash_order[compute_component_labels(src, dst, len(hash_order))]
    return pa.record_batch(
        {
            "node": endpoints.dictionary.take(hash_order),
            "hash": hashes[labels],
            "name": endpoints.dictionary.take(labels),
        }
    )


def _contract_edges(edges_df: DataFrame, seed: int, batch_size: int) -> DataFrame:
    """Return each node with its component labels (``names``), sorted by hash, at most one per batch of edges."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                buffer.append(batch.slice(start, batch_size))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= batch_size:
                    yield _label_local_components(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield _label_local_components(pa.Table.from_batches(buffer))

    return checkpoint_eagerly(
        edges_df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
        # Sort for determinism, so that a retried task produces the same labels.
        .sortWithinPartitions("a", "b")
        .withColumns(
            {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(label_partition, "node string, hash bigint, name string")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.struct("hash", "name")))["name"].alias("names")
        )
    )


def connected_components(
    edges_df: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` and its ``component`` ID, given edges between string IDs ``a`` and ``b``."""
    first_label = F.col("names")[0]
    label_dfs = []
    for pass_index in count():
        contracted_df = _contract_edges(
            edges_df, pass_index // _PASSES_PER_SEED, batch_size
        )
        label_dfs.append(contracted_df.select("node", first_label.alias("component")))
        edges_df = contracted_df.select(
            first_label.alias("a"),
            F.explode(F.slice("names", 2, F.size("names"))).alias("b"),
        )
        if edges_df.isEmpty():
            break
    components_df = label_dfs.pop()
    for previous_df in reversed(label_dfs):
        relabelled_df = previous_df.join(
            components_df.toDF("component", "final"), "component", "left"
        )
        components_df = checkpoint_eagerly(
            relabelled_df.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return components_df


def with_component(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. A node without edges is its own component."""
    labelled_df = df.join(
        connected_components(edges_df).withColumnRenamed("node", node_col),
        node_col,
        "left",
    )
    return labelled_df.select(
        *df.columns, F.coalesce("component", node_col).alias("component")
    )
