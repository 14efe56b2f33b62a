"""Data quality checks, row counts and their two audit logs. A failed check does not stop the pipeline."""

from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import repeated_keys, split_repeats
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.table import Table
from skyledger.weather import BATCH_KEY, FACT_KEY

# Check names and check/run statuses, as written to the audit logs.
QUARANTINE_CHECK = "quarantine_record_check"
UNIQUENESS_CHECK = "fact_uniqueness_check"
PASSED = "PASSED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class AuditScope(NamedTuple):
    """The batches to audit: a DataFrame of ``batch_id`` values and an optional predicate for data skipping."""

    ids: DataFrame
    among: Column | None = None

    def rows_in(self, table: Table) -> DataFrame:
        """Read a table's rows for these batches. The result may also include rows from other batches."""
        return table.read() if self.among is None else table.read().filter(self.among)


def check_status(failed_records: Column) -> Column:
    """Return ``PASSED`` if the failed record count is zero, otherwise ``FAILED``."""
    return F.when(failed_records == 0, PASSED).otherwise(FAILED)


def latest_batch(bronze: DataFrame) -> DataFrame:
    """Return the latest batch and its ingestion time, breaking ties by highest ID. Empty if bronze is empty."""
    return (
        bronze.select(*BATCH_KEY)
        .orderBy(F.desc("ingestion_timestamp"), F.desc("batch_id"))
        .limit(1)
    )


def resolve_batch(
    warehouse: Warehouse,
    batch_id: str | None = None,
    deliveries: DataFrame | None = None,
) -> AuditScope:
    """Resolve the given batch, defaulting to the latest in bronze, if any. Pass all bronze ``deliveries`` to avoid a scan."""
    if batch_id is None:
        latest_row = latest_batch(
            warehouse.bronze.read() if deliveries is None else deliveries
        ).first()
        batch_id = latest_row and latest_row.batch_id
    batch_filter = F.col("batch_id") == batch_id
    ids_df = warehouse.spark.sql(
        "SELECT CAST(:id AS STRING) AS batch_id", args={"id": batch_id}
    )
    return AuditScope(ids_df.filter(batch_filter), batch_filter)


def count_by_batch(**layers: DataFrame) -> DataFrame:
    """Count each layer's rows for every ``batch_id`` present in any layer, in a single aggregation."""
    tagged_dfs = (
        df.select("batch_id", F.lit(index).alias("layer"))
        for index, df in enumerate(layers.values())
    )
    counts = (
        F.count_if(F.col("layer") == index).alias(name)
        for index, name in enumerate(layers)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("batch_id").agg(*counts)


def _count_in_tables(batches: AuditScope, **tables: Table) -> DataFrame:
    layers = {name: batches.rows_in(table) for name, table in tables.items()}
    return (
        count_by_batch(_asked=batches.ids, **layers)
        .filter(F.col("_asked") > 0)
        .drop("_asked")
    )


def _append_to_log(log_table: Table, df: DataFrame, at: datetime | None) -> DataFrame:
    """Append rows to the log with an execution timestamp and return them as read back from the log."""
    execution_timestamp = F.lit(at or datetime.now(UTC))
    log_table.append(
        df.withColumn("execution_timestamp", execution_timestamp).select(
            *log_table.schema().names
        )
    )
    return log_table.read().filter(F.col("execution_timestamp") == execution_timestamp)


def log_checks(
    warehouse: Warehouse, batches: AuditScope, at: datetime | None = None
) -> DataFrame:
    """Run both data quality checks for each batch, then log and return the results.

    The quarantine check counts the batch's quarantined rows. The uniqueness check counts duplicate
    keys across the entire fact table.
    """

    def build_check_result(name: str, table: Table, failed_records: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(table.name).alias("target_table"),
            check_status(failed_records).alias("status"),
            failed_records.cast("bigint").alias("failed_records"),
        )

    duplicate_candidates_df, _ = split_repeats(warehouse.facts.read(), FACT_KEY)
    checks = F.array(
        build_check_result(
            QUARANTINE_CHECK, warehouse.quarantine, F.col("quarantined")
        ),
        build_check_result(
            UNIQUENESS_CHECK,
            warehouse.facts,
            F.lit(repeated_keys(duplicate_candidates_df, FACT_KEY).count()),
        ),
    )
    results_df = _count_in_tables(batches, quarantined=warehouse.quarantine).select(
        "batch_id", F.inline(checks)
    )
    return _append_to_log(warehouse.quality_log, results_df, at)


def log_run(
    warehouse: Warehouse, batches: AuditScope, status: str, at: datetime | None = None
) -> DataFrame:
    """Log and return each batch's current row counts. Later batches may have overwritten some of its rows."""
    counts_df = _count_in_tables(
        batches,
        bronze_count=warehouse.bronze,
        silver_count=warehouse.silver,
        gold_fact_count=warehouse.facts,
    )
    return _append_to_log(
        warehouse.run_log, counts_df.withColumn("status", F.lit(status)), at
    )


def audit_batch(
    warehouse: Warehouse,
    batch_id: str | None = None,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Check one batch (the latest by default) before logging its run. Returns the check results joined to the run record."""
    scope = resolve_batch(warehouse, batch_id, deliveries)
    now = datetime.now(UTC)
    checks_df = log_checks(warehouse, scope, now)
    run_df = (
        log_run(warehouse, scope, SUCCESS, now)
        .drop("execution_timestamp")
        .withColumnRenamed("status", "run_status")
    )
    return checks_df.join(run_df, "batch_id").select(
        *checks_df.columns, *run_df.drop("batch_id").columns
    )
