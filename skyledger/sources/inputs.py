"""Readers for input data: a directory of Parquet tables, and API responses landed as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import weather

# Input tables in a data directory.
WATCH_LIST = "watched_locations"
REQUESTS = "api_requests"
REPLIES = "api_replies"
PAYLOADS = "raw_payloads"
BRONZE = "bronze_observations"
DAY_REPORTS = "bronze_day_reports"
SILVER = "silver_observations"
QUARANTINE = "quarantined_observations"
FACTS = "stored_facts"
RUN_LOG = "run_log"
QUALITY_LOG = "quality_log"
FILE_REGISTER = "table_files"

# Explicit schemas avoid a schema inference job. Bronze observations have schema drift, so their schema is inferred.
_SCHEMAS = {
    WATCH_LIST: weather.WATCH_LIST_SCHEMA,
    REQUESTS: weather.REQUEST_SCHEMA,
    REPLIES: weather.RESPONSE_SCHEMA,
    PAYLOADS: weather.PAYLOAD_SCHEMA,
    DAY_REPORTS: weather.DAILY_REPORT_SCHEMA,
    SILVER: weather.SILVER_SCHEMA,
    QUARANTINE: weather.SILVER_SCHEMA,
    FACTS: weather.FACT_SCHEMA,
    RUN_LOG: weather.RUN_LOG_SCHEMA,
    QUALITY_LOG: weather.QUALITY_LOG_SCHEMA,
    FILE_REGISTER: weather.FILE_MANIFEST_SCHEMA,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table from a data directory."""
    reader = (
        spark.read.schema(_SCHEMAS[table_name])
        if table_name in _SCHEMAS
        else spark.read
    )
    return reader.parquet(input_path(data_dir, table_name))


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from a data directory, in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def read_payload_files(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """Read API responses, stored one per file, as a single batch of raw payloads."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("payload_id"),
        F.lit(batch_id).alias("batch_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("json_str"),
    )
