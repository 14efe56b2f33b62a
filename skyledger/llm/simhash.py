"""Near-duplicate detection using SimHash and a meet-in-the-middle join on Hamming balls.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of each. Every distinct fingerprint
is therefore expanded to its Hamming ball of that radius, and only fingerprints that join on a variant are compared.
Fingerprints are deduplicated first, so the number of rows per join key never exceeds the ball size (65 at the default
radius), however similar the documents are.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import (
    KEY_COLUMNS,
    broadcast_if_small,
    array_literal,
    with_row_key,
    staged,
    unwrap_rows,
    deduplicate_by_key,
)
from skyledger.operators.components import with_component

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLES_PER_BATCH = 50_000


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint: the bits set in more than half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is treated as a single shingle, and a
    text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for hash_batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(hash_batch, "<u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hash_batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "little")


def _compute_fingerprints(keyed_df: DataFrame, shingle_words: int) -> DataFrame:
    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array(
                [
                    compute_simhash(text.as_py() or b"", shingle_words)
                    for text in batch["text"]
                ],
                np.uint64,
            )
            yield batch.drop_columns("text").append_column(
                "bits", pa.array(bits.view(np.int64))
            )

    doc_id = F.col("row.doc_id").cast("long")
    text = F.col("row.text").cast("binary")
    texts_df = keyed_df.select(*KEY_COLUMNS, doc_id.alias("doc_id"), text.alias("text"))
    return staged(
        texts_df.mapInArrow(
            add_fingerprints, "doc long, digest long, doc_id long, bits long"
        )
    )


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct ``bits`` values within Hamming distance ``max_distance``.

    Each fingerprint expands to 65 variants for distances 1 and 2, and 2,081 for 3 and 4. The method does not scale
    to larger distances.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    single_bits = [1 << bit for bit in range(_FINGERPRINT_BITS - 1)] + [
        -1 << _FINGERPRINT_BITS - 1
    ]
    radius = (max_distance + 1) // 2
    masks = [
        sum(flipped)
        for num_flips in range(radius + 1)
        for flipped in combinations(single_bits, num_flips)
    ]
    variants_df = (
        fingerprints_df.select("bits")
        .distinct()
        # An explicit partition count stops AQE from coalescing partitions that look small before the explode.
        .repartition(
            int(fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "bits",
        )
        .select("bits", F.explode(array_literal(masks, "array<bigint>")).alias("mask"))
        .select(F.col("bits").bitwiseXOR(F.col("mask")), "bits")
    )
    a, b = F.col("a"), F.col("b")
    candidates_df = (
        variants_df.toDF("variant", "a")
        .join(variants_df.toDF("variant", "b").hint("merge"), "variant")
        .filter(a < b)
    )
    return (
        candidates_df.select(a, b)
        .distinct()
        .filter(F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    )


def _to_hex(col_name: str) -> Column:
    return F.lower(F.lpad(F.hex(col_name), _FINGERPRINT_BITS // 4, "0"))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to ``leader``, the key and id of the first document in its connected component."""
    first_docs_df = fingerprints_df.groupBy("bits").agg(
        F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
    )
    edges_df = find_near_duplicate_pairs(fingerprints_df, max_distance).select(
        _to_hex("a").alias("a"), _to_hex("b").alias("b")
    )
    components_df = staged(
        with_component(
            first_docs_df.withColumn("node", _to_hex("bits")), "node", edges_df
        )
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    # Staging the representatives forces a new shuffle, which lets Spark split the skewed join for a very large group.
    return components_df.join(staged(representatives_df), "component").select(
        "bits", "leader"
    )


def assign_simhash_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the minimum id in the row's connected component, where edges link fingerprints at most
    ``max_distance`` bits apart. Texts are hashed in full. Null and empty texts have fingerprint 0 and are matched like
    any other. Rows with null or duplicate ids are included, and ``component_id`` is null only if every id in the group
    is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _compute_fingerprints(
        with_row_key(docs_df.select("doc_id", "text")), shingle_words
    )
    return fingerprints_df.join(
        _find_group_representatives(fingerprints_df, max_distance), "bits"
    ).select(
        "doc_id",
        _to_hex("bits").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each ``assign_simhash_groups`` group, preserving all columns.

    Null ids sort last, a row hash breaks ties between equal ids, and exact duplicate rows are kept once.
    """
    keyed_df = with_row_key(docs_df)
    fingerprints_df = _compute_fingerprints(keyed_df, shingle_words)
    representatives_df = (
        _find_group_representatives(fingerprints_df, max_distance)
        .select("leader.doc", "leader.digest")
        .distinct()
    )
    retained_keys_df = staged(
        fingerprints_df.groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .join(representatives_df, KEY_COLUMNS)
    )
    return unwrap_rows(
        deduplicate_by_key(
            keyed_df.join(
                broadcast_if_small(retained_keys_df), KEY_COLUMNS, "left_semi"
            ),
            retained_keys_df,
        )
    )
