"""Incremental refresh of gold from silver's change feed. Cost scales with the changes, not the full history."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY
from skyledger.operators.key_set import KeySet
from skyledger.operators.merge import (
    PREIMAGE,
    RESET,
    deduplicated,
    is_post_image,
    upsert,
)
from skyledger.plans import gold
from skyledger.plans.silver import (
    SILVER_FEED,
    get_applied_version,
    read_changes_between,
)
from skyledger.plans.warehouse import Warehouse
from skyledger.session import checkpoint_eagerly, run_concurrently, staged
from skyledger.sources.table import NULL_PARTITION, Partitions, Table
from skyledger.weather import FACT_KEY, LOCATION_DAY_KEY

Transform = Callable[[DataFrame], DataFrame]


def _read_unapplied_changes(warehouse: Warehouse) -> DataFrame:
    return read_changes_between(
        warehouse,
        get_applied_version(warehouse.facts),
        get_applied_version(warehouse.silver),
    )


def can_refresh(warehouse: Warehouse) -> bool:
    """Return whether the last full build of gold completed and silver has not been overwritten since."""
    is_build_complete = warehouse.daily.manifest().has_applied(
        {SILVER_FEED: get_applied_version(warehouse.facts)}
    )
    return (
        is_build_complete
        and _read_unapplied_changes(warehouse)
        .filter(F.col("change_type") == RESET)
        .isEmpty()
    )


def _refresh_dimension(
    warehouse: Warehouse,
    table: Table,
    get_attributes: Transform,
    get_latest: Transform,
    changes: DataFrame,
    readings: DataFrame,
) -> None:
    """Merge the changed readings into a dimension, keeping the latest row per key.

    Silver is read only if a correction invalidated a row's source reading and no later reading supersedes it.
    """
    incoming = checkpoint_eagerly(get_attributes(readings))
    merged = checkpoint_eagerly(get_latest(table.read().unionByName(incoming)))
    preimages = get_attributes(changes.filter(F.col("change_type") == PREIMAGE))
    stale_rows = merged.intersect(preimages).subtract(incoming)
    table.replace(
        merged
        if stale_rows.isEmpty()
        else get_latest(get_attributes(warehouse.silver.read()))
    )


def _find_fact_partitions(warehouse: Warehouse, affected: KeySet) -> Partitions:
    """Return the UTC partitions for the affected location-days: each date +/- 1 day, plus any with out-of-range facts."""
    day_epochs = F.array(
        *(
            (F.unix_date("observation_date").cast("bigint") + delta) * SECONDS_PER_DAY
            for delta in (-1, 0, 1)
        )
    )
    in_range_epochs = affected.keys.select(
        F.explode(day_epochs).alias("observation_epoch")
    )
    out_of_range_epochs = affected.inside(warehouse.strays.read()).select(
        "observation_epoch"
    )
    return warehouse.facts.partitions_of(in_range_epochs.union(out_of_range_epochs))


def _filter_by_local_dates(facts: DataFrame, days: Partitions) -> DataFrame:
    """Filter facts to the given local dates, using a predicate that is pushed down to the scan."""
    if days is None:
        return facts
    local_date = F.col("observation_date")
    predicate = local_date.isin(
        [date.fromisoformat(day) for day in days if day != NULL_PARTITION]
    )
    return facts.filter(
        predicate | local_date.isNull() if NULL_PARTITION in days else predicate
    )


def _refresh_daily(
    warehouse: Warehouse, affected: KeySet, incoming: DataFrame, match_counts: DataFrame
) -> None:
    """Recompute the affected location-days from post-upsert facts, as rounded means cannot be updated incrementally."""
    partitions = warehouse.daily.partitions_of(affected.keys)
    stored = affected.inside(
        _filter_by_local_dates(
            warehouse.facts.read(_find_fact_partitions(warehouse, affected)), partitions
        )
    )
    recomputed = gold.daily_metrics(upsert(stored, incoming, FACT_KEY, match_counts))
    offsets = {SILVER_FEED: get_applied_version(warehouse.silver)}
    warehouse.daily.rewrite(
        lambda summary: affected.outside(summary).unionByName(recomputed),
        partitions,
        offsets,
    )


def refresh_gold(warehouse: Warehouse) -> DataFrame:
    """Apply pending silver changes to gold and return the affected location-days.

    Only changed readings are upserted, and only their old and new location-days are recomputed. The facts are
    written last, together with the feed offset, so an interrupted refresh can safely be rerun.
    """
    if not can_refresh(warehouse):
        raise RuntimeError("there is no gold to refresh: build it first")
    facts = warehouse.facts
    changes = _read_unapplied_changes(warehouse)
    fact_changes = gold.to_facts(changes, "change_type", "silver_version")
    incoming = deduplicated(
        fact_changes.filter(is_post_image()), FACT_KEY, ["silver_version"]
    )
    incoming = staged(incoming.drop("change_type", "silver_version"))
    overlap = gold.find_fact_overlap(facts, incoming)
    # A reading that reverts to an earlier location overwrites a fact that has no preimage in the change feed.
    overwritten = overlap.overwritten.select(*LOCATION_DAY_KEY)
    affected = KeySet(
        checkpoint_eagerly(
            fact_changes.select(*LOCATION_DAY_KEY).union(overwritten).distinct()
        )
    )

    readings = deduplicated(
        changes.filter(is_post_image()), warehouse.silver_key, ["silver_version"]
    )
    location_readings, condition_readings = gold.get_latest_dimension_readings(readings)
    location_args = (
        warehouse.locations,
        gold.location_descriptions,
        gold.latest_locations,
    )
    condition_args = (
        warehouse.conditions,
        gold.condition_descriptions,
        gold.latest_conditions,
    )
    run_concurrently(
        warehouse.spark,
        lambda: _refresh_dimension(
            warehouse, *location_args, changes, location_readings
        ),
        lambda: _refresh_dimension(
            warehouse, *condition_args, changes, condition_readings
        ),
        lambda: warehouse.strays.rewrite(
            lambda stored: gold.find_out_of_range_facts(
                stored.union(incoming[stored.columns])
            )
        ),
        lambda: _refresh_daily(warehouse, affected, incoming, overlap.matches),
    )
    gold.merge_facts(
        facts, incoming, {SILVER_FEED: get_applied_version(warehouse.silver)}, overlap
    )
    return affected.keys
