"""Query entry points that run the streaming jobs against a data directory.

Each takes ``(spark, data_dir)``, replays its input through the job into a scratch warehouse,
restarting after every micro-batch, and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.json_columns import Field, build_field_columns
from skyledger.plans.warehouse import create_scratch_warehouse
from skyledger.session import shuffle_partitions
from skyledger.sources.inputs import (
    BRONZE,
    PAYLOADS,
    REPLIES,
    REQUESTS,
    SILVER,
    read_input,
)
from skyledger.streaming.jobs import LiveWarehouse
from skyledger.streaming.replay import Replay, split_by_arrival_time, run_replays
from skyledger.weather import LINEAGE, READING_FIELDS

# Partial aggregation leaves each task one row per batch_id before the shuffle, so this is enough at any volume.
_HEALTH_PARTITIONS = 4


def _build_replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrived_at: str = "ingestion_timestamp",
) -> Replay:
    return Replay(split_by_arrival_time(read_input(spark, data_dir, table), arrived_at))


def stream_payloads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed payloads into bronze exactly once and return the bronze rows."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    run_replays(
        live.ingest_payloads, _build_replay(spark, data_dir, PAYLOADS, "landed_at")
    )
    fields = (*READING_FIELDS, Field("o3", "double", "current.air_quality.o3"))
    bronze_df = live.warehouse.bronze.read()
    return bronze_df.select(
        "payload_id", "parsed", *build_field_columns(bronze_df, fields), *LINEAGE
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and return the silver table."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir, silver=SILVER))
    run_replays(live.load_silver, _build_replay(spark, data_dir, BRONZE))
    return live.warehouse.silver.read()


def stream_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return each batch's row count, quarantine count and check status."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    with shuffle_partitions(spark, _HEALTH_PARTITIONS):
        run_replays(live.track_health, _build_replay(spark, data_dir, BRONZE))
    return live.health.read()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the latest valid reading for each location."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    run_replays(live.track_conditions, _build_replay(spark, data_dir, BRONZE))
    return live.conditions.read().drop("ingestion_timestamp", "localtime_epoch")


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver and return the daily measures."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    run_replays(live.track_daily_metrics, _build_replay(spark, data_dir, SILVER))
    return live.daily.read()


def stream_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver and return the sliding 24-hour windows with heavy rain or gale-force gusts."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    run_replays(live.track_alerts, _build_replay(spark, data_dir, SILVER))
    return live.alerts()


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver and return the rainy readings sessionized into rain events."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    run_replays(live.track_rain, _build_replay(spark, data_dir, SILVER))
    return live.rain_events()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and responses and return whether each request succeeded within a minute."""
    live = LiveWarehouse(create_scratch_warehouse(spark, data_dir))
    requests_replay = _build_replay(spark, data_dir, REQUESTS, "requested_at")
    run_replays(
        live.track_requests,
        requests_replay,
        _build_replay(spark, data_dir, REPLIES, "received_at"),
    )
    return live.outcomes.read().drop("requested_at")
