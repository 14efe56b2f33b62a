"""Warehouse table definitions and storage layout."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger import weather
from skyledger.functions.clock import epoch_to_utc_date, timestamp_to_utc_date
from skyledger.functions.sql import quoted
from skyledger.session import make_scratch_path
from skyledger.sources.inputs import input_path, read_input
from skyledger.sources.table import Table
from skyledger.sources.views import refresh_view

_ORIGIN_SCHEMA = "payload_id bigint, request_id bigint, raw_json string, parsed boolean"
_CHANGES_SCHEMA = f"change_type string, {weather.SILVER_SCHEMA}, silver_version bigint"
_OUT_OF_RANGE_FACTS_SCHEMA = (
    "location_key string, observation_date date, observation_epoch bigint"
)
_DELIVERIES_SCHEMA = "batch_id string, ingestion_timestamp timestamp, row_count bigint"
_FAILED_REQUESTS_SCHEMA = """
    request_id bigint, batch_id string, endpoint string, attempts bigint, last_status bigint,
    error string, execution_timestamp timestamp"""


class Warehouse:
    """The tables stored under one root directory.

    Large tables are partitioned by day, so a load rewrites only the affected partitions. Silver and
    the fact table are partitioned by the UTC date of the epoch, which is part of their key, so an update
    never moves a row between partitions.

    With the default ``silver_key``, cities that share a name overwrite each other's readings. Add
    ``region`` and ``country`` to the key to avoid these collisions.

    If ``database`` is set, each write to a non-bronze table also refreshes its persistent view there.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        silver_key: Sequence[str] = weather.SILVER_KEY,
        database: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        self.silver_key = list(silver_key)
        self.tables: dict[str, Table] = {}
        ingestion_date = timestamp_to_utc_date("ingestion_timestamp")
        reading_date = epoch_to_utc_date(F.col("last_updated_epoch"))
        fact_date = epoch_to_utc_date(F.col("observation_epoch"))

        self.bronze = self.table(
            "bronze/brz_weather_observations",
            f"{weather.BRONZE_SCHEMA}, {_ORIGIN_SCHEMA}",
            ingestion_date,
        )
        self.history = self.table(
            "bronze/brz_weather_history",
            f"{weather.DAILY_REPORT_SCHEMA}, {_ORIGIN_SCHEMA}",
            ingestion_date,
        )
        self.forecasts = self.table(
            "bronze/brz_weather_forecasts",
            f"{weather.DAILY_REPORT_SCHEMA}, {_ORIGIN_SCHEMA}",
            ingestion_date,
        )

        self.silver = self.table(
            "silver/slv_weather_observations", weather.SILVER_SCHEMA, reading_date
        )
        self.quarantine = self.table(
            "silver/slv_invalid_records", weather.QUARANTINE_SCHEMA, ingestion_date
        )
        self.changes = self.table(
            "silver/slv_changes", _CHANGES_SCHEMA, F.col("silver_version")
        )

        self.locations = self.table("gold/dim_location")
        self.conditions = self.table("gold/dim_weather_condition")
        self.facts = self.table(
            "gold/fact_weather_observations", weather.FACT_SCHEMA, fact_date
        )
        self.daily = self.table(
            "gold/gld_daily_weather_metrics", partition_by=F.col("observation_date")
        )
        self.strays = self.table("gold/stray_facts", _OUT_OF_RANGE_FACTS_SCHEMA)

        self.quality_log = self.table(
            "observability/data_quality_results", weather.QUALITY_LOG_SCHEMA
        )
        self.run_log = self.table("observability/pipeline_runs", weather.RUN_LOG_SCHEMA)
        self.failed_requests = self.table(
            "observability/failed_requests", _FAILED_REQUESTS_SCHEMA
        )
        self.loaded = self.table("observability/loaded_deliveries", _DELIVERIES_SCHEMA)

    def table(
        self, path: str, schema: str = "", partition_by: Column | None = None
    ) -> Table:
        """Register a table at a path relative to the root. Nothing is created in storage until the first write."""
        table = Table(self.spark, f"{self.root}/{path}", schema, partition_by)
        # Bronze files have differing schemas, and a view cannot declare the merged schema.
        if self.database and not path.startswith("bronze/"):
            table.on_publish = partial(refresh_view, self.database)
        self.tables[table.name] = table
        return table

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temporary view of the same name."""
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, **seed_inputs: str
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory, so a job can run without modifying a data directory.

    ``seed_inputs`` maps each table to the input it is initialized from, e.g. ``facts="stored_facts"``.
    """
    warehouse = Warehouse(spark, make_scratch_path(spark, "warehouse"))
    for table_attr, input_name in seed_inputs.items():
        getattr(warehouse, table_attr).start_from(
            input_path(data_dir, input_name),
            read_input(spark, data_dir, input_name).schema,
        )
    return warehouse
