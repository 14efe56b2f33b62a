"""Keyed deduplication, upserts and change detection."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.key_set import (
    KeySet,
    null_safe_join,
    get_count_and_range_filter,
)
from skyledger.session import checkpoint_eagerly

COPIES_PER_LOT = 100_000

# Change types in a change feed.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
# Signals a full table overwrite, so consumers must reload the table.
RESET = "reset"


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns with nulls lowest.

    The remaining columns break ties, so the result is deterministic across reruns and task retries. Spark
    keeps only each task's top row per key before the shuffle, which limits skew from heavily duplicated keys.
    """
    tiebreakers = [column for column in rows.columns if column not in (*keys, *version)]
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(F.desc, (*version, *tiebreakers) or keys)
    )
    return (
        rows.withColumn("_place", F.row_number().over(latest_first))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, each with its ``row_count``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def split_repeats(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible duplicates and rows with a definitely unique key. Only key hashes are shuffled."""
    hashed_df = rows.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes_df = checkpoint_eagerly(
        repeated_keys(hashed_df, ["_hash"]).select("_hash")
    )
    candidates_df, unique_df = KeySet(duplicate_hashes_df, scattered=True).split(
        hashed_df
    )
    return candidates_df.drop("_hash"), unique_df.drop("_hash")


def deduplicated(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate stored rows with mostly unique keys. Only possible duplicates are shuffled by ``get_latest_per_key``."""
    candidates_df, unique_df = split_repeats(rows, keys)
    return unique_df.unionByName(get_latest_per_key(candidates_df, keys, version))


def _union_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return stored.select(*keys, F.lit(True).alias("_stored")).union(
        incoming.select(*keys, F.lit(False))
    )


def _filter_conflicting_keys(all_keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = all_keys_df.groupBy(*keys).agg(
        F.count_if("_stored").alias("stored_rows"), F.count("*").alias("_rows")
    )
    return checkpoint_eagerly(
        counts_df.filter(F.col("_rows") > F.greatest("stored_rows", F.lit(1))).drop(
            "_rows"
        )
    )


def find_conflicting_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming keys that are duplicated or already stored, with their ``stored_rows``. Only keys are shuffled."""
    return _filter_conflicting_keys(_union_keys(stored, incoming, keys), keys)


def _replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row ``num_copies`` times (must be positive), in chunks to spread large counts across tasks."""
    chunks_df = rows.withColumn(
        "_left", F.explode(F.sequence(num_copies, F.lit(1), F.lit(-COPIES_PER_LOT)))
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(COPIES_PER_LOT)))
    repartitioned_df = chunks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.withColumn("_left", F.explode(copy_indices)).drop("_left")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    matched_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Update every stored row that matches an incoming key, and insert rows with new keys.

    ``incoming`` must have one row per key, and null keys never match. Nothing is deleted, so a key
    stored three times still has three rows. Keys are matched first to avoid shuffling unmatched rows
    on either side. If the keys present on both sides are already known, pass them with their
    ``stored_rows`` counts as ``matched_keys_df``.
    """
    if matched_keys_df is None:
        stored_count, in_stored_range = get_count_and_range_filter(stored.select(*keys))
        if not stored_count:
            return incoming.unionByName(stored)
        matchable_df = incoming.filter(
            in_stored_range & reduce(and_, map(F.isnotnull, keys))
        )
        candidate_keys_df, _ = split_repeats(
            _union_keys(stored, matchable_df, keys), keys
        )
        matched_keys_df = _filter_conflicting_keys(candidate_keys_df, keys)
    merged_df = incoming.unionByName(
        KeySet(matched_keys_df.select(*keys)).outside(stored)
    )
    duplicate_keys_df = matched_keys_df.filter(F.col("stored_rows") > 1)
    if duplicate_keys_df.isEmpty():
        return merged_df
    candidates_df, _ = KeySet(duplicate_keys_df.select(*keys)).split(incoming)
    copies_df = _replicate_rows(
        candidates_df.join(duplicate_keys_df, list(keys)), F.col("stored_rows") - 1
    )
    return merged_df.unionByName(copies_df.drop("stored_rows"))


def upsert_unique(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    *,
    keep_newer: bool = False,
) -> DataFrame:
    """Deduplicate and upsert in one shuffle. Suited to tables with unique keys where most rows change.

    The latest incoming row per key replaces the stored row. With ``keep_newer``, the latest version
    from either side is kept, so the result does not depend on load order.
    """
    if keep_newer:
        return get_latest_per_key(stored.unionByName(incoming), keys, version)
    combined_df = stored.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True))
    )
    return get_latest_per_key(combined_df, keys, ["_incoming", *version]).drop(
        "_incoming"
    )


def flag_group_membership(
    rows: DataFrame, groups_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows that belong to a group in ``groups_df``, which must be distinct."""
    joined_df = null_safe_join(
        rows, groups_df.withColumn(flag_column, F.lit(True)), groups_df.columns, "left"
    )
    return joined_df.select("rows.*", F.col(flag_column).isNotNull().alias(flag_column))


def replace_groups(
    stored: DataFrame, groups_df: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Replace the stored rows of the given groups with ``incoming``. A group may end up empty."""
    return null_safe_join(
        stored, groups_df, groups_df.columns, "left_anti"
    ).unionByName(incoming)


def is_post_image() -> Column:
    """Return a predicate for change feed rows that hold the state after the change."""
    return F.col("change_type").isin(INSERT, POSTIMAGE)


def upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    *,
    keep_newer: bool = False,
    contested: DataFrame | None = None,
) -> DataFrame:
    """Return the changes ``upsert_unique`` would make, as rows with a ``change_type``. Keys must not be null.

    New keys emit an insert, and updated keys a preimage and a postimage. Unchanged keys (compared null-safely)
    emit nothing. Rows with no key conflict are emitted as inserts without a shuffle. If the result of
    ``find_conflicting_keys``, or a superset of it, is already available, pass it as ``contested``.
    """
    contested = (
        find_conflicting_keys(stored, incoming, keys)
        if contested is None
        else contested
    )
    conflicting_keys = KeySet(contested.select(*keys))
    (candidates_df, inserts_df), (stored_candidates_df, _) = conflicting_keys.split(
        incoming
    ), conflicting_keys.split(stored)
    values = F.struct(
        *version,
        *(column for column in incoming.columns if column not in (*keys, *version)),
    )
    old, new = F.col("_old"), F.col("_new")
    change_types = F.when(old.isNull(), F.lit([INSERT])).when(
        new > old if keep_newer else new != old, F.lit([PREIMAGE, POSTIMAGE])
    )
    return (
        get_latest_per_key(candidates_df, keys, version)
        .select(*keys, values.alias("_new"))
        .join(
            stored_candidates_df.select(*keys, values.alias("_old")), list(keys), "left"
        )
        .withColumn("change_type", F.explode(change_types))
        .withColumn("_image", F.when(is_post_image(), new).otherwise(old))
        .select("change_type", *keys, "_image.*")
        .select("change_type", *incoming.columns)
        .unionByName(inserts_df.withColumn("change_type", F.lit(INSERT)))
    )


def apply_changes(
    stored: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply one load's ``upsert_changes`` output to the stored rows. Inserted and unchanged rows need no shuffle."""
    updated_keys = KeySet(
        checkpoint_eagerly(
            changes_df.filter(F.col("change_type") == PREIMAGE).select(*keys)
        )
    )
    unchanged_df = updated_keys.outside(stored)
    return (
        changes_df.filter(is_post_image())
        .select(*stored.columns)
        .unionByName(unchanged_df)
    )
