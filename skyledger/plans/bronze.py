"""Bronze layer: raw API responses, stored as the original JSON alongside the parsed nested columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.json_parse import parse_objects
from skyledger.plans.silver import filter_by_batches
from skyledger.session import checkpoint_eagerly, repartition_across_cores
from skyledger.sources.table import FeedOffsets, Table
from skyledger.weather import SOURCE_SYSTEM

_ORIGIN_IDS = ("payload_id", "request_id")
_PAYLOAD_KEY = ["payload_id", "batch_id"]


def with_lineage(
    df: DataFrame, json_col: str, ingested_at: Column, *extra_cols: str
) -> DataFrame:
    """Select the raw JSON with its lineage columns: payload or request ID, ingestion time, batch and source system."""
    return df.select(
        *extra_cols,
        *(
            name if name in df.columns else F.lit(None).cast("bigint").alias(name)
            for name in _ORIGIN_IDS
        ),
        F.col(json_col).alias("raw_json"),
        ingested_at.alias("ingestion_timestamp"),
        "batch_id",
        F.lit(SOURCE_SYSTEM).alias("source_system"),
    )


def prepare_landed_payloads(payloads: DataFrame) -> DataFrame:
    """Add lineage columns to landed payloads, using ``landed_at`` as the ingestion timestamp."""
    return with_lineage(payloads, "json_str", F.col("landed_at"))


def parse_and_append(
    bronze: Table, raw_records: DataFrame, offsets: FeedOffsets = None
) -> None:
    """Parse ``raw_json``, including any new fields, and append the rows. Skip the write if the input is empty."""
    if not raw_records.isEmpty():
        bronze.append(
            parse_objects(
                repartition_across_cores(raw_records), "raw_json", bronze.schema()
            ),
            offsets,
            gather=False,
        )


def ingest_payloads(bronze: Table, payloads: DataFrame) -> None:
    """Append the landed payloads that are not yet in bronze, so that reruns are idempotent.

    IDs from the same batches are checked first, across all date partitions. The raw JSON goes through the anti-join
    only if some payloads have already been ingested.
    """
    raw_records = prepare_landed_payloads(payloads)
    if bronze.exists():
        existing_keys = filter_by_batches(
            bronze.read(), raw_records.select("batch_id").distinct()
        ).select(*_PAYLOAD_KEY)
        if not existing_keys.join(raw_records, _PAYLOAD_KEY, "left_semi").isEmpty():
            raw_records = checkpoint_eagerly(
                raw_records.join(existing_keys.dropna(), _PAYLOAD_KEY, "left_anti")
            )
    parse_and_append(bronze, raw_records)
