"""Run the weather warehouse: each command is one job for a scheduler to call."""

import argparse
import logging
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger import weather
from skyledger.catalog import QUERIES
from skyledger.plans import (
    audit,
    gold,
    maintenance,
    polling,
    recovery,
    silver,
    workflow,
)
from skyledger.plans.bronze import ingest_payloads
from skyledger.plans.warehouse import Warehouse
from skyledger.reports import dashboards, operations
from skyledger.session import build_session
from skyledger.settings import Settings
from skyledger.sources.inputs import read_payload_files
from skyledger.sources.service import DEFAULT_FORECAST_DAYS
from skyledger.streaming.jobs import LiveWarehouse
from skyledger.streaming.replay import run_available_now, watch_folder

SERVICE_KEY_ENV_VAR = "SKYLEDGER_SERVICE_KEY"
# Exit status for a command that completed with some failed requests.
EXIT_REQUESTS_FAILED = 3

logger = logging.getLogger(__name__)

_DASHBOARDS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "temperature": gold.temperature_dashboard,
    "rain": lambda warehouse: dashboards.rain_and_wind_summary(warehouse.silver.read()),
    "health": lambda warehouse: operations.batch_health(
        warehouse.run_log.read(), warehouse.quality_log.read(), warehouse.bronze.read()
    ),
}
# Maps each streaming job name to its method and the schemas of its source directories.
_STREAMS = {
    "layers": (LiveWarehouse.load_all_layers, [weather.PAYLOAD_SCHEMA]),
    "bronze": (LiveWarehouse.ingest_payloads, [weather.PAYLOAD_SCHEMA]),
    "silver": (LiveWarehouse.load_silver, [weather.BRONZE_SCHEMA]),
    "health": (LiveWarehouse.track_health, [weather.BRONZE_SCHEMA]),
    "conditions": (LiveWarehouse.track_conditions, [weather.BRONZE_SCHEMA]),
    "daily": (LiveWarehouse.track_daily_metrics, [weather.SILVER_SCHEMA]),
    "alerts": (LiveWarehouse.track_alerts, [weather.SILVER_SCHEMA]),
    "rain": (LiveWarehouse.track_rain, [weather.SILVER_SCHEMA]),
    "requests": (
        LiveWarehouse.track_requests,
        [weather.REQUEST_SCHEMA, weather.RESPONSE_SCHEMA],
    ),
}


class Commands:
    """CLI commands, one per public method. Method docstrings are the help text. Spark is started lazily."""

    def __init__(self, options: argparse.Namespace, spark: SparkSession | None):
        self.options = options
        self.status = 0
        self._given_spark = spark

    @cached_property
    def _spark(self) -> SparkSession:
        conf_overrides = dict(setting.split("=", 1) for setting in self.options.conf)
        return self._given_spark or build_session(self.options.master, conf_overrides)

    @cached_property
    def _settings(self) -> Settings:
        return Settings.load(self.options.settings)

    @cached_property
    def _live(self) -> LiveWarehouse:
        return LiveWarehouse(
            self._settings.open_warehouse(self._spark), self._settings.rules
        )

    @property
    def _warehouse(self) -> Warehouse:
        return self._live.warehouse

    def _output(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.show, truncate=False)

    def _call_service(
        self, fetch_and_ingest: Callable, build_requests: Callable, *request_args
    ) -> None:
        poller = self._settings.poller(
            self._warehouse, os.environ.get(SERVICE_KEY_ENV_VAR, "")
        )
        logger.info("calling the service for batch %s", self.options.batch_id)
        requests = build_requests(
            self._settings.watched_places(self._spark),
            self.options.batch_id,
            *request_args,
        )
        if failed_count := fetch_and_ingest(poller, requests).count():
            logger.warning(
                "%d requests failed; run again with this --batch-id to retry only those",
                failed_count,
            )
            self.status = EXIT_REQUESTS_FAILED

    def _landed(self) -> DataFrame | None:
        if self.options.files:
            logger.info(
                "reading %s as batch %s", self.options.files, self.options.batch_id
            )
            return read_payload_files(
                self._spark, self.options.files, self.options.batch_id
            )
        if self.options.payloads:
            return self._spark.read.schema(weather.PAYLOAD_SCHEMA).parquet(
                self.options.payloads
            )
        return None

    def run(self) -> None:
        """Ingest landed payloads or poll the service, then run the silver, gold, audit and maintenance steps."""
        payloads_df = self._landed()
        if payloads_df is None:
            self.poll()
        checks_df = workflow.run_workflow(
            self._warehouse,
            payloads_df,
            rules=self._settings.rules,
            incremental=self.options.incremental,
            retention_hours=self._settings.retention_hours,
        )
        self._output(checks_df)

    def poll(self) -> None:
        """Ingest the current weather for every monitored location into bronze."""
        self._call_service(polling.Poller.poll_current, polling.current_requests)

    def backfill(self) -> None:
        """Backfill a date range of historical weather for every monitored location."""
        date_range = (self.options.first_day, self.options.last_day)
        self._call_service(
            polling.Poller.backfill_history, polling.history_requests, *date_range
        )

    def forecast(self) -> None:
        """Ingest the forecast for every monitored location."""
        self._call_service(
            polling.Poller.ingest_forecasts,
            polling.forecast_requests,
            self.options.days,
        )

    def ingest(self) -> None:
        """Parse landed payloads into bronze."""
        ingest_payloads(self._warehouse.bronze, self._landed())

    def silver(self) -> None:
        """Validate bronze rows, quarantine invalid ones and upsert the rest into silver."""
        if self.options.batches:
            batch_ids_df = self._spark.createDataFrame(
                zip(self.options.batches), "batch_id string"
            )
            silver.load_batches(self._warehouse, batch_ids_df, self._settings.rules)
        else:
            workflow.update_silver(
                self._warehouse, self._settings.rules, self.options.incremental
            )

    def gold(self) -> None:
        """Refresh the dimension, fact and daily tables from silver."""
        workflow.update_gold(self._warehouse, self.options.incremental)

    def audit(self) -> None:
        """Log the quality checks and row counts of a batch."""
        self._output(audit.audit_batch(self._warehouse, self.options.batch_id))

    def maintain(self) -> None:
        """Compact small files, and print the unused paths that are past retention."""
        for expiry in maintenance.maintain(
            self._warehouse, self._settings.retention_hours
        ).values():
            for path in expiry.safe_to_delete:
                print(path)

    def resume(self) -> None:
        """Load pending data not covered by a completed load into the quarantine, silver and fact tables."""
        recovery.load_pending(self._warehouse, rules=self._settings.rules)

    def release(self) -> None:
        """Move quarantined rows that pass the current validation rules to silver."""
        outcomes_df = silver.release_quarantined(self._warehouse, self._settings.rules)
        self._output(outcomes_df.groupBy("outcome").count())

    def dedup(self) -> None:
        """Deduplicate the fact table, keeping the latest row per key, then rebuild gold."""
        gold.deduplicate_facts(self._warehouse.facts)
        gold.build_gold(self._warehouse)

    def rebuild(self) -> None:
        """Rebuild quarantine, silver and gold from bronze, replacing their contents."""
        recovery.rebuild(self._warehouse, self._settings.rules)

    def stream(self) -> None:
        """Run a streaming job on the Parquet files that arrive in a directory."""
        job, schemas = _STREAMS[self.options.job]
        if len(self.options.folders) != len(schemas):
            raise ValueError(
                f"the {self.options.job} job watches {len(schemas)} folder(s)"
            )
        streams = (
            watch_folder(self._spark, *source)
            for source in zip(self.options.folders, schemas)
        )
        writer = job(self._live, *streams)
        if self.options.every:
            writer.trigger(processingTime=self.options.every).start().awaitTermination()
        else:
            run_available_now(writer)

    def dashboard(self) -> None:
        """Show the metrics for a dashboard."""
        self._output(_DASHBOARDS[self.options.name](self._warehouse))

    def sql(self) -> None:
        """Run Spark SQL against the warehouse tables, including the streaming tables."""
        self._warehouse.register_views()
        self._output(self._spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a named query against a directory of input tables. No settings file is required."""
        self._output(QUERIES[self.options.name](self._spark, self.options.data_dir))

    def queries(self) -> None:
        """List the named queries."""
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--settings",
        default="skyledger.json",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands = {
        name: subparsers.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }

    for name in ("run", "ingest"):
        input_group = commands[name].add_mutually_exclusive_group(
            required=name == "ingest"
        )
        input_group.add_argument(
            "--payloads",
            help="a Parquet table of payload_id, batch_id, landed_at and json_str",
        )
        input_group.add_argument(
            "--files", help="a folder with one JSON answer per file"
        )
    for name in ("run", "ingest", "poll", "backfill", "forecast"):
        commands[name].add_argument(
            "--batch-id",
            default=str(uuid.uuid4()),
            help="repeat an id to finish its batch",
        )
    for name in ("run", "silver", "gold"):
        commands[name].add_argument(
            "--incremental", action="store_true", help="handle only what is new"
        )
    commands["backfill"].add_argument("first_day", type=date.fromisoformat)
    commands["backfill"].add_argument("last_day", type=date.fromisoformat)
    commands["forecast"].add_argument("--days", type=int, default=DEFAULT_FORECAST_DAYS)
    commands["silver"].add_argument(
        "--batches", nargs="+", metavar="ID", help="load or replay only these batches"
    )
    commands["audit"].add_argument(
        "--batch-id", help="the batch to audit (default: the newest)"
    )
    commands["stream"].add_argument("job", choices=_STREAMS)
    commands["stream"].add_argument(
        "folders", nargs="+", help="for the requests job: the calls, then the replies"
    )
    commands["stream"].add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )
    commands["dashboard"].add_argument("name", choices=_DASHBOARDS)
    commands["sql"].add_argument("statement")
    commands["query"].add_argument("name", choices=QUERIES, metavar="name")
    commands["query"].add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    commands = Commands(_build_parser().parse_args(argv), spark)
    getattr(commands, commands.options.command)()
    return commands.status
