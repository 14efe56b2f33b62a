"""Resumable loads and full rebuilds from bronze."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.rules import Rules, filter_invalid_rows
from skyledger.plans.audit import FAILED, SUCCESS, AuditScope, log_run
from skyledger.plans.gold import build_gold, merge_facts, to_facts
from skyledger.plans.silver import (
    SILVER_FEED,
    get_applied_version,
    flatten_observations,
    merge_readings,
    quarantine_rejects,
    replace_readings,
)
from skyledger.plans.warehouse import Warehouse
from skyledger.session import broadcast_if_small, run_concurrently
from skyledger.sources.table import Partitions
from skyledger.weather import BATCH_KEY, RULES


def find_pending_deliveries(
    warehouse: Warehouse, before: datetime | None = None, days: Partitions = None
) -> DataFrame:
    """Return the bronze deliveries not covered by a completed load, optionally limited by cutoff time or partition.

    A delivery that has gained rows since it was loaded is pending again.
    """
    deliveries = (
        warehouse.bronze.read(days)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    if before:
        deliveries = deliveries.filter(F.col("ingestion_timestamp") < before)
    return broadcast_if_small(
        deliveries.join(warehouse.loaded.read(), deliveries.columns, "left_anti")
    )


def read_delivery_rows(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Read the bronze rows of the given deliveries, scanning only their date partitions."""
    bronze = warehouse.bronze.read(warehouse.bronze.partitions_of(deliveries))
    return bronze.join(deliveries, list(BATCH_KEY), "left_semi")


def load_pending(
    warehouse: Warehouse,
    before: datetime | None = None,
    rules: Rules = RULES,
    on_written: Callable[[str], None] = lambda table_name: None,
) -> None:
    """Load the pending deliveries into the quarantine, silver and fact tables, and log the run.

    Each write is idempotent, and deliveries are marked as loaded only at the very end, so calling
    this again after an interruption completes the load from persisted state alone.
    ``on_written`` is called with each table's name after that table is written.
    """
    deliveries = find_pending_deliveries(warehouse, before)
    if deliveries.isEmpty():
        return
    observations = flatten_observations(read_delivery_rows(warehouse, deliveries))
    silver = warehouse.silver
    try:
        quarantine_rejects(warehouse, observations, rules)
        on_written(warehouse.quarantine.name)
        merge_readings(warehouse, observations, rules)
        on_written(silver.name)
        # Once the fact table's offset is ahead of the daily table's, gold needs a full build rather than a refresh.
        warehouse.facts.mark({SILVER_FEED: get_applied_version(silver)})
        merge_facts(
            warehouse.facts, to_facts(silver.read(silver.partitions_of(observations)))
        )
        on_written(warehouse.facts.name)
    except Exception:
        log_run(warehouse, AuditScope(deliveries), FAILED)
        raise
    log_run(warehouse, AuditScope(deliveries), SUCCESS)
    warehouse.loaded.append(deliveries)


def rebuild(warehouse: Warehouse, rules: Rules = RULES) -> None:
    """Overwrite quarantine, silver and all of gold using only bronze data. Bronze is not modified."""
    observations = flatten_observations(warehouse.bronze.read())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine.replace(filter_invalid_rows(observations, rules)),
        lambda: replace_readings(warehouse, observations, rules),
    )
    build_gold(warehouse, keep_stored_facts=False)
