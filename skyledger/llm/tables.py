"""Helpers for staging tables, broadcasts, literals and corpus row keys."""

import json
import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import make_scratch_path

# Sort key added by ``with_row_key``. Rows with the same key are exact duplicates.
KEY_COLUMNS = ["doc", "digest"]
BROADCAST_ROWS = 500_000

_MAX_DOC_ID = (1 << 63) - 1
_COPIES_PER_BATCH = 10_000


def staged(df: DataFrame) -> DataFrame:
    """Eagerly materialise a DataFrame as Parquet in shared scratch storage, so it survives executor loss."""
    spark = df.sparkSession
    path = make_scratch_path(spark, "corpus")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow staged table if its row count is small, and a sort-merge join otherwise."""
    return stored.hint("broadcast" if stored.count() <= BROADCAST_ROWS else "merge")


class _PickledByValue:
    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_with_classes(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def array_literal(value: list, data_type: str) -> Column:
    """Build a single literal from a list. ``lit`` would cost one expression and one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def hash_sample(distinct_df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows, prefiltering to keep the single-task limit cheap."""
    sample_hash = F.xxhash64(column)
    return (
        distinct_df.filter(
            F.pmod(sample_hash, F.lit(distinct_df.count() + 1)) < 2 * max_rows
        )
        .orderBy(sample_hash, column)
        .limit(max_rows)
    )


def content_hash(text: Column | str) -> list[Column]:
    """Return a 128-bit text hash as ``high`` and ``low`` columns. 64 bits would collide across billions of texts."""
    return [
        F.xxhash64(F.lit(1), text).alias("high"),
        F.xxhash64(F.lit(2), text).alias("low"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``KEY_COLUMNS`` and nest the input columns in a ``row`` struct to avoid name collisions.

    Keys sort by ``doc_id``, nulls last. Ties are broken by a hash of the whole row.
    """
    row = F.col("row")
    # Keep the hash last: each column after it doubles the constraints the optimizer infers from it.
    return docs.select(F.struct("*").alias("row")).select(
        row,
        F.coalesce(row["doc_id"].cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(row["text"], F.to_json(row.dropFields("text"))).alias("digest"),
    )


def unwrap_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing any column of the same name."""
    field_names = df.schema["row"].dataType.names
    row_columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return df.select(
        *row_columns, *(value.alias(name) for name, value in result_columns.items())
    )


def get_max_copies(key_counts: DataFrame) -> int:
    """Return the maximum ``copies`` value in a table of per-key counts, or 1 if it is empty."""
    return key_counts.agg(F.max("copies")).first()[0] or 1


def deduplicate_by_key(df: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Keep one row per ``with_row_key`` key, skipping the shuffle if ``key_counts`` shows no duplicates."""
    return df.dropDuplicates(KEY_COLUMNS) if get_max_copies(key_counts) > 1 else df


def explode_copies(key_counts: DataFrame, at_most: float = math.inf) -> DataFrame:
    """Repeat each row ``copies`` times, with a zero-based index in ``copy``.

    Batches of copies are first repartitioned to avoid skew, unless ``at_most``, an upper bound on ``copies``, fits in one batch.
    """
    last_copy = F.col("copies") - 1
    first_copy = F.col("first_copy")
    batches = key_counts.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_BATCH))),
    )
    if at_most > _COPIES_PER_BATCH:
        batches = batches.repartition(*KEY_COLUMNS, first_copy)
    copy_index = F.explode(
        F.sequence(first_copy, F.least(first_copy + _COPIES_PER_BATCH - 1, last_copy))
    )
    return batches.withColumn("copy", copy_index).drop("first_copy", "copies")
