"""Run compaction and file expiry for the four large tables, or plan them from a file register."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.warehouse import Warehouse
from skyledger.session import run_concurrently
from skyledger.sources.table import Table
from skyledger.sources.upkeep import (
    RETENTION_HOURS,
    TARGET_FILE_BYTES,
    ExpiryResult,
    compact,
    expire,
)

# Names of the maintained tables as they appear in the file register.
_MAINTAINED_TABLES = (
    "brz_weather_observations",
    "slv_weather_observations",
    "fact_weather_observations",
    "gld_daily_weather_metrics",
)


def get_maintained_tables(warehouse: Warehouse) -> tuple[Table, ...]:
    """Return the bronze, silver, fact and daily tables."""
    return warehouse.bronze, warehouse.silver, warehouse.facts, warehouse.daily


def maintain(
    warehouse: Warehouse,
    retention_hours: float = RETENTION_HOURS,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[str, ExpiryResult]:
    """Compact the four large tables, then expire old directories in every table. Return the expiry result per table."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(compact, table, target_bytes)
            for table in get_maintained_tables(warehouse)
        )
    )
    return {
        name: expire(table, retention_hours) for name, table in warehouse.tables.items()
    }


def find_compaction_candidates(
    file_register: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the date partitions in a file register whose small files can be compacted into fewer files."""
    small_file_size = F.when(F.col("size_bytes") < target_bytes, F.col("size_bytes"))
    return (
        file_register.filter(
            F.isnull("removed_at") & F.col("table_name").isin(*_MAINTAINED_TABLES)
        )
        .groupBy("table_name", "folder_day", "path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy("table_name", "folder_day")
        .agg(
            F.count("*").alias("live_files"),
            F.count(small_file_size).alias("small_files"),
            F.sum(small_file_size).alias("small_bytes"),
        )
        .withColumn(
            "target_files",
            F.greatest(F.ceil(F.col("small_bytes") / target_bytes), F.lit(1)),
        )
        .filter(F.col("target_files") < F.col("small_files"))
    )


def find_expired_files(
    file_register: DataFrame, as_of: datetime, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """Return the registered files that no table references and that were marked removed before the retention cutoff."""
    live_paths = file_register.filter(F.isnull("removed_at")).select("path").distinct()
    return (
        file_register.filter(
            F.isnotnull("removed_at") & F.col("table_name").isin(*_MAINTAINED_TABLES)
        )
        .groupBy("table_name", "path")
        .agg(
            F.max("removed_at").alias("retired_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
        .filter(F.col("retired_at") < as_of - timedelta(hours=retention_hours))
        .join(live_paths, "path", "left_anti")
        .select("table_name", "path", "retired_at", "size_bytes")
    )
