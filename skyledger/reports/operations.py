"""Operational reports on pipeline runs, audit coverage and storage usage."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_to_utc_date
from skyledger.plans.audit import (
    QUARANTINE_CHECK,
    SUCCESS,
    UNIQUENESS_CHECK,
    count_by_batch,
)
from skyledger.weather import BATCH_KEY


def _union_deliveries(layers: tuple[DataFrame, ...]) -> DataFrame:
    return reduce(DataFrame.union, (layer.select(*BATCH_KEY) for layer in layers))


def batch_health(runs: DataFrame, checks: DataFrame, *layers: DataFrame) -> DataFrame:
    """Return the latest run, quarantine count and ingestion-to-run latency for each logged batch."""
    run_columns = ("status", "bronze_count", "silver_count", "gold_fact_count")
    latest_runs = (
        runs.groupBy("batch_id")
        .agg(
            F.count("*").alias("runs"),
            F.max(F.struct("execution_timestamp", *run_columns)).alias("latest"),
        )
        .select(
            "batch_id",
            "runs",
            *(f"latest.{column}" for column in (*run_columns, "execution_timestamp")),
        )
    )
    latest_checks = (
        checks.filter(F.col("check_name") == QUARANTINE_CHECK)
        .groupBy("batch_id")
        .agg(
            F.max_by(
                "failed_records", F.struct("execution_timestamp", "failed_records")
            ).alias("quarantine_count")
        )
    )
    ingestion_times = (
        _union_deliveries(layers)
        .groupBy("batch_id")
        .agg(F.max("ingestion_timestamp").alias("ingested_at"))
    )
    return (
        latest_runs.join(latest_checks, "batch_id", "left")
        .join(ingestion_times, "batch_id", "left")
        .withColumn(
            "latency_seconds",
            (F.unix_micros("execution_timestamp") - F.unix_micros("ingested_at")) / 1e6,
        )
    )


def unaudited_batches(
    runs: DataFrame, checks: DataFrame, *layers: DataFrame
) -> DataFrame:
    """Find batches with stored rows whose logs are missing a successful run or either quality check."""
    counts = count_by_batch(
        stored_rows=_union_deliveries(layers),
        runs=runs,
        successes=runs.filter(F.col("status") == SUCCESS),
        **{
            name: checks.filter(F.col("check_name") == name)
            for name in (QUARANTINE_CHECK, UNIQUENESS_CHECK)
        },
    )
    problem = (
        F.when(F.col("runs") == 0, "never_logged")
        .when(F.col("successes") == 0, "never_succeeded")
        .when(F.least(QUARANTINE_CHECK, UNIQUENESS_CHECK) == 0, "check_missing")
    )
    return counts.filter((F.col("stored_rows") > 0) & problem.isNotNull()).select(
        "batch_id", problem.alias("problem"), "stored_rows", "runs"
    )


def _merge_active_intervals(file_register: DataFrame) -> DataFrame:
    """Merge each file's overlapping ``added_at`` to ``removed_at`` intervals, keeping the maximum size."""
    file_key = ("table_name", "path")
    removed_at = F.col("removed_at")
    file_window = Window.partitionBy(*file_key).orderBy(
        "added_at", removed_at, "size_bytes"
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps_previous = F.bool_or(removed_at.isNull()).over(preceding_window) | (
        F.col("added_at") <= F.max(removed_at).over(preceding_window)
    )
    return (
        file_register.select(*file_key, "added_at", removed_at, "size_bytes")
        .dropna(subset="added_at")
        .distinct()
        .withColumn("opens", F.when(overlaps_previous, 0).otherwise(1))
        .withColumn("period", F.sum("opens").over(file_window))
        .groupBy(*file_key, "period")
        .agg(
            F.min("added_at").alias("added_at"),
            F.when(F.every(removed_at.isNotNull()), F.max(removed_at)).alias(
                "removed_at"
            ),
            F.max("size_bytes").alias("size_bytes"),
        )
    )


def storage_by_day(file_register: DataFrame) -> DataFrame:
    """Return files added, files removed and end-of-day storage usage per table and UTC day with changes."""
    file_delta = F.when(F.col("event") == "added_at", 1).otherwise(-1)
    cumulative_window = Window.partitionBy("table_name").orderBy("day")
    return (
        _merge_active_intervals(file_register)
        .unpivot(
            ["table_name", "size_bytes"], ["added_at", "removed_at"], "event", "at"
        )
        .filter(F.isnotnull("at"))
        .groupBy("table_name", timestamp_to_utc_date("at").alias("day"))
        .agg(
            F.count_if(file_delta > 0).alias("files_added"),
            F.count_if(file_delta < 0).alias("files_retired"),
            F.sum(file_delta).alias("files"),
            F.sum(file_delta * F.col("size_bytes")).alias("bytes"),
        )
        .withColumns(
            {
                f"live_{metric}": F.sum(metric).over(cumulative_window)
                for metric in ("files", "bytes")
            }
        )
        .drop("files", "bytes")
    )
