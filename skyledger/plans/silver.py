"""Silver layer: one valid, flattened row per city and epoch. Rows that fail validation are quarantined."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.json_columns import Field, build_field_columns
from skyledger.operators.merge import (
    PREIMAGE,
    RESET,
    apply_changes,
    find_conflicting_keys,
    get_latest_per_key,
    replace_groups,
    upsert_changes,
)
from skyledger.operators.rules import Rules, filter_valid_rows, filter_invalid_rows
from skyledger.plans.warehouse import Warehouse
from skyledger.session import (
    BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint_eagerly,
    run_concurrently,
)
from skyledger.sources.table import Partitions, Table, partition_name
from skyledger.weather import (
    BATCH_KEY,
    LINEAGE,
    OBSERVATION_FIELDS,
    RULES,
    SILVER_COLUMNS,
    SILVER_VERSION,
)

# Progress key under which silver and downstream tables record the last ``silver_version`` they applied.
SILVER_FEED = "silver"
# Maximum number of batch IDs to push down as a scan filter. Larger sets use a join.
LISTED_BATCHES = 10_000


def flatten_observations(bronze: DataFrame, *extra_fields: Field) -> DataFrame:
    """Flatten bronze rows into silver's 37 columns plus any extra fields. Missing or mistyped values become null."""
    return bronze.select(
        *build_field_columns(bronze, (*OBSERVATION_FIELDS, *extra_fields)), *LINEAGE
    )


class LoadScope(NamedTuple):
    """A load's deliveries, its quarantine and silver partitions, and a predicate covering its epochs."""

    deliveries: DataFrame
    ingestion_days: Partitions
    reading_days: Partitions
    epochs: Column


def compute_load_scope(warehouse: Warehouse, observations: DataFrame) -> LoadScope:
    """Determine in one scan which stored rows a load can affect. Each delivery appears once per reading date."""
    epoch = F.col("last_updated_epoch")
    by_day = observations.groupBy(
        *BATCH_KEY, warehouse.silver.partition_by.alias("day")
    )
    epoch_ranges = checkpoint_eagerly(
        by_day.agg(F.min(epoch).alias("first"), F.max(epoch).alias("last"))
    )
    row_count, ingestion_days, reading_days, min_epoch, max_epoch = epoch_ranges.agg(
        F.count("*"),
        F.collect_set(partition_name(warehouse.quarantine.partition_by)),
        F.collect_set(partition_name(F.col("day"))),
        F.min("first"),
        F.max("last"),
    ).first()
    deliveries = epoch_ranges.select(*BATCH_KEY)
    return LoadScope(
        deliveries.hint("broadcast") if row_count <= BROADCAST_ROWS else deliveries,
        ingestion_days,
        reading_days,
        epoch.between(min_epoch, max_epoch) | epoch.isNull(),
    )


def quarantine_rejects(
    warehouse: Warehouse,
    observations: DataFrame,
    rules: Rules = RULES,
    scope: LoadScope | None = None,
) -> None:
    """Quarantine the invalid rows of complete deliveries, replacing any previously stored for those deliveries.

    This makes reruns idempotent, and a rerun with relaxed rules removes the rows that now pass.
    """
    deliveries = (
        scope.deliveries if scope else observations.select(*BATCH_KEY).distinct()
    )
    warehouse.quarantine.rewrite(
        lambda existing: replace_groups(
            existing, deliveries, filter_invalid_rows(observations, rules)
        ),
        (
            scope.ingestion_days
            if scope
            else warehouse.quarantine.partitions_of(observations)
        ),
        gather=False,
    )


def get_applied_version(table: Table) -> int:
    """Return the last silver change version applied to a table, or 0 if there is none."""
    return table.manifest().progress.get(SILVER_FEED, 0)


def read_changes_between(warehouse: Warehouse, after: int, until: int) -> DataFrame:
    """Read the published changes from version ``after`` (exclusive) to ``until`` (inclusive)."""
    changes = warehouse.changes.read(
        {str(version) for version in range(after + 1, until + 1)}
    )
    return changes.filter(F.col("silver_version").between(after + 1, until))


def _publish_changes(warehouse: Warehouse, changes: DataFrame) -> int:
    version = get_applied_version(warehouse.changes) + 1
    versioned_changes = changes.withColumn(
        "silver_version", F.lit(version).cast("bigint")
    )
    warehouse.changes.append(versioned_changes, {SILVER_FEED: version}, gather=False)
    return version


def _apply_published_changes(warehouse: Warehouse) -> None:
    """Apply pending changes to silver from its change table, which is at most one load ahead.

    Only partitions with updates are rewritten. Inserts into other partitions are appended as new files.
    """
    silver = warehouse.silver
    published_version = get_applied_version(warehouse.changes)
    if get_applied_version(silver) < published_version:
        changes = read_changes_between(
            warehouse, published_version - 1, published_version
        )
        silver.rewrite(
            lambda existing: apply_changes(existing, changes, warehouse.silver_key),
            silver.partitions_of(changes.filter(F.col("change_type") == PREIMAGE)),
            {SILVER_FEED: published_version},
            gather=False,
        )


def merge_readings(
    warehouse: Warehouse,
    observations: DataFrame,
    rules: Rules = RULES,
    keep_newer: bool = False,
    scope: LoadScope | None = None,
) -> None:
    """Upsert the latest valid row per key. With ``keep_newer``, newer existing rows are preserved.

    Changes are published before they are applied to silver, so the change table has no gaps and a load
    interrupted between the two steps is completed by the next one.

    Keys are matched before validation, which would need every column. Full rows are then compared only for
    conflicting keys, and read only from the silver partitions that have a match. Passing the load's ``scope``
    avoids a scan to find its partitions.
    """
    _apply_published_changes(warehouse)
    silver = warehouse.silver
    key = warehouse.silver_key
    if scope:
        candidates = silver.read(scope.reading_days).filter(scope.epochs)
    else:
        candidates = silver.read(silver.partitions_of(observations))
    conflicts = find_conflicting_keys(candidates, observations, key)
    existing = silver.read(
        silver.partitions_of(conflicts.filter(F.col("stored_rows") > 0))
    )
    valid = filter_valid_rows(observations, rules)
    _publish_changes(
        warehouse,
        upsert_changes(
            existing,
            valid,
            key,
            SILVER_VERSION,
            keep_newer=keep_newer,
            contested=conflicts,
        ),
    )
    _apply_published_changes(warehouse)


def replace_readings(
    warehouse: Warehouse, observations: DataFrame, rules: Rules = RULES
) -> None:
    """Publish a reset and overwrite silver with the latest valid row per key, without reading existing rows."""
    version = _publish_changes(
        warehouse, warehouse.spark.range(1).select(F.lit(RESET).alias("change_type"))
    )
    readings = get_latest_per_key(
        filter_valid_rows(observations, rules), warehouse.silver_key, SILVER_VERSION
    )
    warehouse.silver.replace(readings, {SILVER_FEED: version})


def load_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: Rules = RULES,
    keep_newer: bool = False,
) -> LoadScope:
    """Validate bronze rows, quarantine invalid ones and upsert the rest. Safe to rerun. Returns the load scope."""
    observations = flatten_observations(bronze)
    scope = compute_load_scope(warehouse, observations)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejects(warehouse, observations, rules, scope),
        lambda: merge_readings(warehouse, observations, rules, keep_newer, scope),
    )
    return scope


def filter_by_batches(bronze: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the rows of the given batches. Prefers a filter to a join so scans can skip unrelated row groups."""
    requested_batches = batches.select("batch_id")
    batch_ids = [batch_id for (batch_id,) in requested_batches.take(LISTED_BATCHES + 1)]
    if len(batch_ids) <= LISTED_BATCHES:
        return bronze.filter(
            F.col("batch_id").isin(
                [batch_id for batch_id in batch_ids if batch_id is not None]
            )
        )
    return bronze.join(broadcast_if_small(requested_batches), "batch_id", "left_semi")


def load_batches(
    warehouse: Warehouse, batches: DataFrame, rules: Rules = RULES
) -> None:
    """Load or replay batches by ``batch_id``, in any order. A stale reading never overwrites a newer one."""
    load_silver(
        warehouse,
        filter_by_batches(warehouse.bronze.read(), batches),
        rules,
        keep_newer=True,
    )


def split_by_rules(
    df: DataFrame, rules: Rules, valid_table: Table, invalid_table: Table
) -> None:
    """Split rows by the given rules, overwriting one table with the valid rows and another with the invalid rows."""
    run_concurrently(
        df.sparkSession,
        lambda: valid_table.replace(filter_valid_rows(df, rules)),
        lambda: invalid_table.replace(filter_invalid_rows(df, rules)),
    )


def release_quarantined(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Revalidate quarantined rows against new rules and move those that now pass to silver.

    Existing silver rows are not overwritten. Rows that still fail are deduplicated and stay in quarantine.
    Returns the latest row for each passing key, with its ``outcome`` and ``rows_cleared``.
    """
    key = warehouse.silver_key
    quarantined = warehouse.quarantine.read().select(*SILVER_COLUMNS)
    valid = filter_valid_rows(quarantined, rules)
    existing = warehouse.silver.read(warehouse.silver.partitions_of(valid))
    outcomes = checkpoint_eagerly(
        get_latest_per_key(valid, key, SILVER_VERSION)
        .join(
            existing.select(*key, F.lit("already_present").alias("outcome")),
            key,
            "left",
        )
        .fillna("released", "outcome")
        .join(valid.groupBy(*key).agg(F.count("*").alias("rows_cleared")), key)
    )
    # Write silver first: a failure between the writes leaves rows in both tables, which the next run cleans up.
    merge_readings(
        warehouse,
        outcomes.filter(F.col("outcome") == "released").select(*SILVER_COLUMNS),
        rules,
    )
    warehouse.quarantine.replace(filter_invalid_rows(quarantined.distinct(), rules))
    return outcomes
