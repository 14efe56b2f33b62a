"""Deployment settings, loaded from a JSON file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger import weather
from skyledger.operators.rules import Rules
from skyledger.plans.polling import Poller, deduplicate_watch_list
from skyledger.plans.warehouse import Warehouse
from skyledger.sources.service import HttpService, RetryPolicy
from skyledger.sources.upkeep import RETENTION_HOURS


@dataclass(frozen=True)
class Settings:
    """Warehouse, polling and validation settings. The API key is never stored here.

    ``places`` lists a few locations by name; ``watch_list`` is the path to a Parquet table for larger lists.
    ``rule_changes`` adds or overrides validation rules by name; a null value removes the rule.
    ``database`` is the Spark catalog database that holds persistent views of the tables.
    """

    warehouse: str
    database: str | None = None
    silver_key: Sequence[str] = weather.SILVER_KEY
    rule_changes: Mapping[str, str | None] = field(default_factory=dict)
    retention_hours: float = RETENTION_HOURS
    base_url: str | None = None
    places: Sequence[str] = ()
    watch_list: str | None = None
    tries: int = RetryPolicy.tries
    timeout_seconds: float = RetryPolicy.timeout_seconds
    calling_tasks: int = HttpService.tasks

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a JSON file. Unknown keys and missing required keys raise ``ValueError``."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (TypeError, ValueError) as exc:
            raise ValueError(f"{path} holds no valid settings: {exc}") from exc

    @property
    def rules(self) -> Rules:
        """The default validation rules with this deployment's overrides applied."""
        return {
            name: rule
            for name, rule in {**weather.RULES, **self.rule_changes}.items()
            if rule is not None
        }

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse, which does not have to exist yet."""
        return Warehouse(spark, self.warehouse, self.silver_key, self.database)

    def watched_places(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated locations from ``watch_list`` if set, otherwise from ``places``."""
        if self.watch_list:
            return deduplicate_watch_list(
                spark.read.schema(weather.WATCH_LIST_SCHEMA).parquet(self.watch_list)
            )
        entries = [(index, place, None) for index, place in enumerate(self.places, 1)]
        return deduplicate_watch_list(
            spark.createDataFrame(entries, weather.WATCH_LIST_SCHEMA)
        )

    def poller(self, warehouse: Warehouse, key: str) -> Poller:
        """Create a poller for the live weather API."""
        if not self.base_url:
            raise ValueError("calling the service needs base_url in the settings")
        service = HttpService(self.base_url, self.calling_tasks)
        return Poller(
            warehouse, service, key, RetryPolicy(self.tries, self.timeout_seconds)
        )
