"""Poll current weather, history and forecasts for a list of locations and ingest the responses into bronze."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import normalize_text
from skyledger.plans.bronze import parse_and_append, with_lineage
from skyledger.plans.warehouse import Warehouse
from skyledger.session import broadcast_if_small, run_concurrently
from skyledger.sources.service import (
    CURRENT,
    DEFAULT_FORECAST_DAYS,
    FORECAST,
    HISTORY,
    RetryPolicy,
    Service,
    fetch,
)
from skyledger.sources.table import Table

_REQUEST_KEY = ["request_id", "batch_id"]


def deduplicate_watch_list(watch_list: DataFrame) -> DataFrame:
    """Deduplicate a watch list by normalized query text, keeping the lowest ``location_id``.

    ``q`` is the normalized text. ``added_on`` is the location's earliest date, or null if any entry has no date.
    """
    added_on = F.when(F.every(F.isnotnull("added_on")), F.min("added_on"))
    return (
        watch_list.groupBy(normalize_text("q").alias("q"))
        .agg(F.min("location_id").alias("location_id"), added_on.alias("added_on"))
        .filter(F.col("q") != "")
    )


def _build_requests(
    places: DataFrame,
    batch_id: str,
    endpoint: str,
    dt: Column | None = None,
    days: int | None = None,
) -> DataFrame:
    """Build requests with deterministic IDs, so that replanning a batch produces the same IDs."""
    requests = places.select(
        "location_id",
        F.lit(batch_id).alias("batch_id"),
        F.lit(endpoint).alias("endpoint"),
        "q",
        F.lit(dt).cast("date").alias("dt"),
        F.lit(days).cast("bigint").alias("days"),
    )
    return requests.select(
        F.xxhash64("batch_id", "endpoint", "location_id", "dt").alias("request_id"), "*"
    )


def current_requests(places: DataFrame, batch_id: str) -> DataFrame:
    """Build one current weather request per location (``location_id``, ``q``)."""
    return _build_requests(places, batch_id, CURRENT)


def history_requests(
    places: DataFrame, batch_id: str, first_day: date, last_day: date
) -> DataFrame:
    """Build one history request per location and day in an inclusive date range."""
    if first_day > last_day:
        raise ValueError("the period ends before it starts")
    location_days = places.withColumn(
        "day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    return _build_requests(location_days, batch_id, HISTORY, dt=F.col("day"))


def forecast_requests(
    places: DataFrame, batch_id: str, days: int = DEFAULT_FORECAST_DAYS
) -> DataFrame:
    """Build one forecast request per location."""
    return _build_requests(places, batch_id, FORECAST, days=days)


def _filter_pending_requests(requests: DataFrame, bronze: Table) -> DataFrame:
    """Return the requests with no response in bronze. Responses from other batches are dropped before any shuffle."""
    if not bronze.exists():
        return requests
    batches = broadcast_if_small(requests.select("batch_id").distinct())
    return requests.join(
        bronze.read().join(batches, "batch_id", "left_semi"), _REQUEST_KEY, "left_anti"
    )


@dataclass(frozen=True)
class Poller:
    """Sends API requests and ingests the responses into a warehouse.

    Each method selects the requests for its own endpoint, skips those whose response is already
    ingested, and returns the ones that failed. Failures are also logged in ``failed_requests``.
    """

    warehouse: Warehouse
    service: Service
    key: str = field(repr=False)
    policy: RetryPolicy = RetryPolicy()

    def poll_current(self, requests: DataFrame) -> DataFrame:
        """Ingest current weather into the bronze observations table."""
        return self._land(requests, CURRENT, self.warehouse.bronze)

    def backfill_history(self, requests: DataFrame) -> DataFrame:
        """Ingest historical weather into the bronze history table."""
        return self._land(requests, HISTORY, self.warehouse.history, "endpoint")

    def ingest_forecasts(self, requests: DataFrame) -> DataFrame:
        """Ingest forecasts into the bronze forecast table."""
        return self._land(requests, FORECAST, self.warehouse.forecasts, "endpoint")

    def _land(
        self, requests: DataFrame, endpoint: str, bronze: Table, *extra_cols: str
    ) -> DataFrame:
        pending = _filter_pending_requests(
            requests.filter(F.col("endpoint") == endpoint), bronze
        )
        results = fetch(pending, self.service, self.key, self.policy)

        now = F.lit(datetime.now(UTC))
        responses = with_lineage(
            results.filter("succeeded"), "payload", now, *extra_cols
        )
        failures = results.filter(~F.col("succeeded")).select(
            *_REQUEST_KEY,
            "endpoint",
            "attempts",
            "last_status",
            "error",
            now.alias("execution_timestamp")
        )
        bronze.create()
        run_concurrently(
            self.warehouse.spark,
            lambda: parse_and_append(bronze, responses),
            lambda: self.warehouse.failed_requests.append(failures),
        )
        return failures
