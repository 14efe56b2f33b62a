"""Structured Streaming jobs. Each takes streaming DataFrames and returns a writer for the caller to trigger and start."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_to_period,
    epoch_to_utc_date,
    timestamp_to_utc_date,
)
from skyledger.functions.exact import decimal_sum
from skyledger.operators.merge import upsert_unique
from skyledger.operators.rules import (
    Rules,
    filter_valid_rows,
    fails_any_rule,
    filter_invalid_rows,
)
from skyledger.operators.series import aggregate_runs
from skyledger.operators.summary import at_least, max_of, min_of, row_count, total
from skyledger.plans.audit import check_status
from skyledger.plans.bronze import parse_and_append, prepare_landed_payloads
from skyledger.plans.gold import to_facts
from skyledger.plans.silver import flatten_observations, merge_readings
from skyledger.plans.warehouse import Warehouse
from skyledger.plans.workflow import load_new_deliveries, update_gold
from skyledger.reports.dashboards import GALE_KPH
from skyledger.reports.readings import BY_LOCATION, select_location_series
from skyledger.session import run_concurrently
from skyledger.sources.table import FeedOffsets
from skyledger.streaming.sinks import (
    StreamingAggregateTable,
    build_foreach_batch_writer,
)
from skyledger.weather import (
    DAILY_MEASURES,
    LOCATION_DAY_KEY,
    RULES,
    SILVER_VERSION,
    location_key,
)

ALERT_RAIN_MM = 20
RAIN_SESSION_GAP_SECONDS = 7 * SECONDS_PER_HOUR
RESPONSE_TIMEOUT = timedelta(seconds=60)

_HEALTH_SCHEMA = """
    batch_id string, bronze_count bigint, quarantine_count bigint, status string,
    last_ingested timestamp, max_lag_seconds bigint"""
_CONDITIONS_SCHEMA = """
    location_key string, city string, last_updated_epoch bigint, temp_celsius double, humidity bigint,
    wind_speed double, precipitation_mm double, condition string, batch_id string,
    ingestion_timestamp timestamp, localtime_epoch bigint"""
_OUTCOMES_SCHEMA = "request_id bigint, endpoint string, requested_at timestamp, answered_at timestamp, overdue boolean"
_RESPONSES_SCHEMA = "request_id bigint, received_at timestamp"
_REQUEST_COLUMNS = ("request_id", "endpoint", "requested_at")
_ALERT_MEASURES = {
    "readings": row_count(),
    "rain_mm": total("precipitation_mm"),
    "peak_gust_kph": max_of("gust_speed"),
    "rain_alert": at_least(total("precipitation_mm"), ALERT_RAIN_MM),
    "wind_alert": at_least(max_of("gust_speed"), GALE_KPH),
}
_RAIN_EVENT_MEASURES = {
    "start_epoch": min_of("epoch"),
    "end_epoch": max_of("epoch"),
    "readings": row_count(),
    "total_mm": total("precipitation_mm"),
    "peak_mm": max_of("precipitation_mm"),
}


class LiveWarehouse:
    """Streaming jobs for a warehouse and the live tables they maintain."""

    def __init__(self, warehouse: Warehouse, rules: Rules = RULES):
        self.warehouse = warehouse
        self.rules = rules
        table = warehouse.table
        self.health = table("observability/live_batch_health", _HEALTH_SCHEMA)
        self.conditions = table("gold/live_current_conditions", _CONDITIONS_SCHEMA)
        self.outcomes = table(
            "observability/live_request_outcomes",
            _OUTCOMES_SCHEMA,
            timestamp_to_utc_date("requested_at"),
        )
        self.answers = table(
            "observability/live_answers",
            _RESPONSES_SCHEMA,
            timestamp_to_utc_date("received_at"),
        )

        daily_table = table(
            "gold/live_daily_weather_metrics", partition_by=F.col("observation_date")
        )
        alerts_table = table(
            "gold/live_weather_alerts",
            partition_by=timestamp_to_utc_date("window_start"),
        )
        rain_table = table(
            "gold/live_showers",
            partition_by=epoch_to_utc_date(F.col("slot") * RAIN_SESSION_GAP_SECONDS),
        )
        self.daily = StreamingAggregateTable(
            daily_table, LOCATION_DAY_KEY, DAILY_MEASURES
        )
        self.windows = StreamingAggregateTable(
            alerts_table, ("location_key", "window_start"), _ALERT_MEASURES
        )
        self.showers = StreamingAggregateTable(
            rain_table, ("location_key", "slot"), _RAIN_EVENT_MEASURES
        )

    def ingest_payloads(self, payloads_df: DataFrame) -> DataStreamWriter:
        """Append landed payloads to bronze. The schema may evolve with each micro-batch."""
        bronze = self.warehouse.bronze
        return build_foreach_batch_writer(
            prepare_landed_payloads(payloads_df),
            bronze,
            "payloads",
            lambda batch_df, offsets: parse_and_append(bronze, batch_df, offsets),
        )

    def load_all_layers(self, payloads_df: DataFrame) -> DataStreamWriter:
        """Like ``ingest_payloads``, but also load each micro-batch into silver and gold."""
        warehouse = self.warehouse

        def load_batch(batch_df: DataFrame, offsets: FeedOffsets) -> None:
            parse_and_append(warehouse.bronze, batch_df, offsets)
            load_new_deliveries(
                warehouse, self.rules, warehouse.bronze.partitions_of(batch_df)
            )
            update_gold(warehouse, incremental=True)

        return build_foreach_batch_writer(
            prepare_landed_payloads(payloads_df),
            warehouse.bronze,
            "payloads",
            load_batch,
        )

    def load_silver(self, bronze_df: DataFrame) -> DataStreamWriter:
        """Quarantine invalid bronze rows and upsert the rest. An older version never overwrites a newer one."""
        warehouse = self.warehouse

        def load_batch(batch_df: DataFrame, offsets: FeedOffsets) -> None:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.quarantine.append(
                    filter_invalid_rows(batch_df, self.rules), offsets, gather=False
                ),
                lambda: merge_readings(
                    warehouse, batch_df, self.rules, keep_newer=True
                ),
            )

        return build_foreach_batch_writer(
            flatten_observations(bronze_df), warehouse.silver, "bronze", load_batch
        )

    def track_health(self, bronze_df: DataFrame) -> DataStreamWriter:
        """Maintain batch metrics in ``health``. One row per ``batch_id`` is small enough for Spark's state store.

        Each shuffle partition writes a state file per micro-batch, so start this job with few shuffle partitions.
        """
        invalid_count = F.count_if(fails_any_rule(self.rules))
        health_df = (
            flatten_observations(bronze_df)
            .groupBy("batch_id")
            .agg(
                F.count("*").alias("bronze_count"),
                invalid_count.alias("quarantine_count"),
                check_status(invalid_count).alias("status"),
                F.max("ingestion_timestamp").alias("last_ingested"),
                F.max(
                    F.unix_seconds("ingestion_timestamp") - F.col("last_updated_epoch")
                ).alias("max_lag_seconds"),
            )
        )

        def upsert_batch(batch_df: DataFrame, _: FeedOffsets) -> None:
            self.health.rewrite(
                lambda existing_df: upsert_unique(
                    existing_df, batch_df, ["batch_id"], ()
                )
            )

        return build_foreach_batch_writer(
            health_df, self.health, "bronze", upsert_batch
        ).outputMode("update")

    def track_conditions(self, bronze_df: DataFrame) -> DataStreamWriter:
        """Upsert the latest valid reading for each location into ``conditions``."""
        readings_df = (
            filter_valid_rows(flatten_observations(bronze_df), self.rules)
            .select("*", location_key(), F.col("name").alias("city"))
            .select(*self.conditions.schema().names)
        )
        version_columns = ("last_updated_epoch", *SILVER_VERSION)

        def upsert_batch(batch_df: DataFrame, _: FeedOffsets) -> None:
            self.conditions.rewrite(
                lambda existing_df: upsert_unique(
                    existing_df, batch_df, BY_LOCATION, version_columns, keep_newer=True
                )
            )

        return build_foreach_batch_writer(
            readings_df, self.conditions, "bronze", upsert_batch
        )

    def track_daily_metrics(self, silver_df: DataFrame) -> DataStreamWriter:
        """Incrementally update the ``daily`` measures, accepting arbitrarily late readings."""
        return self.daily.follow(to_facts(silver_df))

    def track_alerts(self, silver_df: DataFrame) -> DataStreamWriter:
        """Maintain rainfall, peak gusts and alert flags over 24-hour windows that slide every six hours."""
        window = F.window(
            F.timestamp_seconds("last_updated_epoch"), "24 hours", "6 hours"
        )
        readings_df = select_location_series(
            silver_df,
            "precipitation_mm",
            "gust_speed",
            window["start"].alias("window_start"),
        )
        return self.windows.follow(readings_df)

    def alerts(self) -> DataFrame:
        """Return the windows currently flagged for heavy rain or gale-force gusts."""
        return self.windows.read().filter(F.col("rain_alert") | F.col("wind_alert"))

    def track_rain(self, silver_df: DataFrame) -> DataStreamWriter:
        """Aggregate rainy readings per time bucket. A bucket is one session gap long, so it cannot hold two events."""
        rain_df = select_location_series(silver_df, "precipitation_mm").filter(
            F.col("precipitation_mm") > 0
        )
        return self.showers.follow(
            rain_df.withColumn(
                "slot", epoch_to_period(F.col("epoch"), RAIN_SESSION_GAP_SECONDS)
            )
        )

    def rain_events(self) -> DataFrame:
        """Sessionize the time buckets into rain events. This happens on read, so a late reading can merge two events."""
        return aggregate_runs(
            self.showers.read(),
            BY_LOCATION,
            "slot",
            lambda lag: F.col("start_epoch") - lag("end_epoch")
            <= RAIN_SESSION_GAP_SECONDS,
            F.min("start_epoch").alias("start_epoch"),
            F.max("end_epoch").alias("end_epoch"),
            F.sum("readings").alias("readings"),
            decimal_sum("total_mm").alias("total_mm"),
            F.max("peak_mm").alias("peak_mm"),
        )

    def track_requests(
        self, requests_df: DataFrame, responses_df: DataFrame
    ) -> DataStreamWriter:
        """Record in ``outcomes`` when each request got its first successful response, if within ``RESPONSE_TIMEOUT``.

        Successful responses are stored in ``answers`` because a response may be processed before its request.
        """
        successful_df = responses_df.filter(F.col("status") == 200).select(
            "request_id", "received_at"
        )
        events_df = requests_df.select(*_REQUEST_COLUMNS).unionByName(
            successful_df, allowMissingColumns=True
        )
        return build_foreach_batch_writer(
            events_df, self.outcomes, "calls", self._match_calls
        )

    def _match_calls(self, events_df: DataFrame, offsets: FeedOffsets) -> None:
        """Join requests to responses. A match falls on the request date or the next, so other partitions are pruned."""
        requested_at = F.col("requested_at")
        received_at = F.col("received_at")
        answered_at = F.min(
            F.when(
                received_at.between(requested_at, requested_at + RESPONSE_TIMEOUT),
                received_at,
            )
        )
        self.answers.append(
            events_df.filter(received_at.isNotNull())
            .select("request_id", received_at)
            .distinct(),
            offsets,
        )

        def compute_outcomes(existing_df: DataFrame) -> DataFrame:
            requests_df = existing_df.select(*_REQUEST_COLUMNS).union(
                events_df.filter(requested_at.isNotNull()).select(*_REQUEST_COLUMNS)
            )
            response_bounds_df = requests_df.select(
                F.explode(F.array(requested_at, requested_at + RESPONSE_TIMEOUT)).alias(
                    "received_at"
                )
            )
            return (
                requests_df.join(
                    self.answers.read(self.answers.partitions_of(response_bounds_df)),
                    "request_id",
                    "left",
                )
                .groupBy(*_REQUEST_COLUMNS)
                .agg(
                    answered_at.alias("answered_at"),
                    answered_at.isNull().alias("overdue"),
                )
            )

        affected_times_df = events_df.select(
            F.explode(
                F.array(requested_at, received_at, received_at - RESPONSE_TIMEOUT)
            ).alias("requested_at")
        )
        self.outcomes.rewrite(
            compute_outcomes, self.outcomes.partitions_of(affected_times_df), offsets
        )
