"""Orchestration of the five pipeline tasks, in order: ingest, silver, gold, audit and maintenance."""

import logging

from pyspark.sql import DataFrame

from skyledger.operators.rules import Rules
from skyledger.plans.audit import FAILED, audit_batch, log_run, resolve_batch
from skyledger.plans.bronze import ingest_payloads
from skyledger.plans.gold import build_gold
from skyledger.plans.maintenance import maintain
from skyledger.plans.recovery import read_delivery_rows, find_pending_deliveries
from skyledger.plans.refresh import can_refresh, refresh_gold
from skyledger.plans.silver import get_applied_version, load_silver
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.table import Partitions
from skyledger.sources.upkeep import RETENTION_HOURS
from skyledger.weather import RULES

logger = logging.getLogger(__name__)


def load_new_deliveries(
    warehouse: Warehouse, rules: Rules = RULES, days: Partitions = None
) -> None:
    """Load deliveries not yet processed by an incremental load, optionally limited to the given bronze partitions."""
    deliveries = find_pending_deliveries(warehouse, days=days)
    if not deliveries.isEmpty():
        load_silver(
            warehouse, read_delivery_rows(warehouse, deliveries), rules, keep_newer=True
        )
        warehouse.loaded.append(deliveries)


def update_silver(
    warehouse: Warehouse, rules: Rules = RULES, incremental: bool = False
) -> DataFrame | None:
    """Load all of bronze into silver and return its deliveries. If incremental, load only new ones and return None."""
    if incremental:
        load_new_deliveries(warehouse, rules)
        return None
    return load_silver(warehouse, warehouse.bronze.read(), rules).deliveries


def update_gold(warehouse: Warehouse, incremental: bool = False) -> None:
    """Rebuild gold from all of silver, or incrementally apply the silver changes since its last update."""
    if not (incremental and can_refresh(warehouse)):
        build_gold(warehouse)
    elif get_applied_version(warehouse.facts) < get_applied_version(warehouse.silver):
        refresh_gold(warehouse)


def run_workflow(
    warehouse: Warehouse,
    payloads: DataFrame | None = None,
    *,
    rules: Rules = RULES,
    incremental: bool = False,
    retention_hours: float = RETENTION_HOURS,
) -> DataFrame:
    """Process landed payloads or polled bronze data into daily weather metrics per city. Returns the audit results.

    If a task fails, downstream tasks are skipped and the run is logged as failed. Safe to rerun.
    ``incremental`` produces the same tables, but validates and rewrites only new data.
    """
    try:
        if payloads is not None:
            logger.info("ingesting payloads into %s", warehouse.root)
            ingest_payloads(warehouse.bronze, payloads)
        logger.info("loading silver")
        deliveries = update_silver(warehouse, rules, incremental)
        logger.info("building gold")
        update_gold(warehouse, incremental)
        logger.info("auditing the newest batch")
        audit = audit_batch(warehouse, deliveries=deliveries)
        logger.info("compacting tables")
        maintain(warehouse, retention_hours)
    except Exception:
        log_run(warehouse, resolve_batch(warehouse), FAILED)
        raise
    return audit
