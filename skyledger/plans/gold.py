"""Gold layer: a star schema with two dimensions and a fact table, plus daily aggregates of the facts."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    parse_local_date,
    epoch_to_utc_date,
    parse_timestamp_ntz,
)
from skyledger.operators.merge import get_latest_per_key, repeated_keys, upsert
from skyledger.operators.summary import summarise
from skyledger.plans.silver import SILVER_FEED, get_applied_version
from skyledger.plans.warehouse import Warehouse
from skyledger.session import checkpoint_eagerly, run_concurrently
from skyledger.sources.table import Partitions, FeedOffsets, Table
from skyledger.weather import (
    DAILY_MEASURES,
    FACT_COLUMNS,
    FACT_KEY,
    FACT_VERSION,
    LOCATION_DAY_KEY,
    location_key,
)

# Dimension column holding the epoch of the row's source reading.
DESCRIBED_AT = "described_at_epoch"
# Location attributes of a reading, excluding the name.
_LOCATION_ATTRIBUTES = ("region", "country", "latitude", "longitude", "timezone_id")


def get_latest_dimension_readings(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest epoch per distinct set of location attributes and of condition attributes, in one scan."""
    location_cols = ["name", *_LOCATION_ATTRIBUTES]
    condition_cols = ["condition_code", "condition"]
    latest = checkpoint_eagerly(
        silver.groupingSets(
            [location_cols, condition_cols], *location_cols, *condition_cols
        ).agg(
            F.max("last_updated_epoch").alias("last_updated_epoch"),
            (F.grouping("name") == 0).alias("of_location"),
        )
    )
    return latest.filter(F.col("of_location")), latest.filter(~F.col("of_location"))


def location_descriptions(silver: DataFrame) -> DataFrame:
    """Return each location's distinct attribute sets. Partial aggregation removes most rows before the first shuffle."""
    return (
        silver.groupBy("name", *_LOCATION_ATTRIBUTES)
        .agg(F.max("last_updated_epoch").alias(DESCRIBED_AT))
        .select(
            location_key(),
            F.col("name").alias("city"),
            *_LOCATION_ATTRIBUTES,
            DESCRIBED_AT
        )
    )


def latest_locations(descriptions: DataFrame) -> DataFrame:
    return get_latest_per_key(descriptions, ["location_key"], [DESCRIBED_AT])


def build_location_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per location, with the attributes of its latest reading."""
    return latest_locations(location_descriptions(silver))


def condition_descriptions(silver: DataFrame) -> DataFrame:
    """Return each distinct pair of condition code and text, with its latest epoch."""
    condition_text = F.col("condition").alias("condition_text")
    return silver.groupBy("condition_code", condition_text).agg(
        F.max("last_updated_epoch").alias(DESCRIBED_AT)
    )


def latest_conditions(descriptions: DataFrame) -> DataFrame:
    latest_first = F.struct(F.bitwise_not(DESCRIBED_AT), "condition_text")
    return descriptions.groupBy("condition_code").agg(
        F.min_by("condition_text", latest_first).alias("condition_text"),
        F.max(DESCRIBED_AT).alias(DESCRIBED_AT),
    )


def build_condition_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per condition code with its latest text, breaking ties by ascending text."""
    return latest_conditions(condition_descriptions(silver))


def to_facts(silver: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each reading to a fact row. Keys are computed rather than looked up, so no join is needed."""
    last_updated = F.col("last_updated")
    derived_cols = {
        "location_key": location_key(),
        "observation_epoch": F.col("last_updated_epoch"),
        "observation_date": parse_local_date(last_updated),
        "observation_timestamp": parse_timestamp_ntz(last_updated),
    }
    return silver.withColumns(derived_cols).select(*FACT_COLUMNS, *extra_cols)


def daily_metrics(facts: DataFrame) -> DataFrame:
    """Compute the 17 measures per location and local date. Unparseable timestamps are grouped under a null date."""
    return summarise(facts, LOCATION_DAY_KEY, DAILY_MEASURES)


class FactOverlap(NamedTuple):
    """Partitions of the incoming facts, the key and date of each fact they overwrite, and ``stored_rows`` per key."""

    days: Partitions
    overwritten: DataFrame
    matches: DataFrame


def find_fact_overlap(facts: Table, incoming: DataFrame) -> FactOverlap:
    """Match incoming facts to stored facts once, for reuse by later steps. Valid only until the table changes."""
    partitions = facts.partitions_of(incoming)
    stored = facts.read(partitions).select(*FACT_KEY, "observation_date")
    overwritten = checkpoint_eagerly(stored.join(incoming, list(FACT_KEY), "left_semi"))
    match_counts = checkpoint_eagerly(
        overwritten.groupBy(*FACT_KEY).agg(F.count("*").alias("stored_rows"))
    )
    return FactOverlap(partitions, overwritten, match_counts)


def merge_facts(
    facts: Table,
    incoming: DataFrame,
    offsets: FeedOffsets = None,
    overlap: FactOverlap | None = None,
) -> None:
    """Upsert facts. A fact is never deleted, even when its reading moves to another location."""
    partitions, match_counts = (
        (overlap.days, overlap.matches)
        if overlap
        else (facts.partitions_of(incoming), None)
    )
    facts.rewrite(
        lambda stored: upsert(stored, incoming, FACT_KEY, match_counts),
        partitions,
        offsets,
        gather=False,
    )


def deduplicate_facts(facts: Table) -> None:
    """Repair a fact table that fails its uniqueness check, keeping the latest row per key."""
    facts.rewrite(
        lambda stored: get_latest_per_key(stored, FACT_KEY, FACT_VERSION),
        facts.partitions_of(repeated_keys(facts.read(), FACT_KEY)),
    )


def find_out_of_range_facts(facts: DataFrame) -> DataFrame:
    """Index the facts whose local date is null or more than one day from their UTC partition date.

    Returns one epoch per location-day and partition, which is enough to locate the partition.
    """
    partition_date = epoch_to_utc_date(F.col("observation_epoch"))
    is_in_range = F.coalesce(
        F.abs(F.datediff("observation_date", partition_date)) <= 1, F.lit(False)
    )
    out_of_range = facts.filter(~is_in_range).groupBy(
        *LOCATION_DAY_KEY, partition_date.alias("folder")
    )
    return out_of_range.agg(F.min("observation_epoch").alias("observation_epoch")).drop(
        "folder"
    )


def build_gold(warehouse: Warehouse, keep_stored_facts: bool = True) -> None:
    """Build gold from all of silver. Facts are upserted if ``keep_stored_facts``, otherwise overwritten like the rest.

    The silver version is recorded on the fact table before the first write and on the daily table after the last.
    This distinguishes an interrupted build from a complete one that can be refreshed incrementally.
    """
    spark, facts = warehouse.spark, warehouse.facts
    offsets = {SILVER_FEED: get_applied_version(warehouse.silver)}
    silver = warehouse.silver.read()

    def write_dimensions() -> None:
        location_readings, condition_readings = get_latest_dimension_readings(silver)
        warehouse.locations.replace(build_location_dimension(location_readings))
        warehouse.conditions.replace(build_condition_dimension(condition_readings))

    def write_facts_and_aggregates() -> None:
        if keep_stored_facts:
            merge_facts(facts, to_facts(silver))
        else:
            facts.replace(to_facts(silver), gather=False)
        merged = facts.read()
        run_concurrently(
            spark,
            lambda: warehouse.daily.replace(daily_metrics(merged)),
            lambda: warehouse.strays.replace(find_out_of_range_facts(merged)),
        )

    facts.mark(offsets)
    run_concurrently(spark, write_dimensions, write_facts_and_aggregates)
    warehouse.daily.mark(offsets)


def read_daily_by_city(warehouse: Warehouse, *location_cols: str) -> DataFrame:
    """Read the daily table, joined to ``city`` and any other ``location_cols`` from the location dimension."""
    if not warehouse.daily.exists():
        raise RuntimeError("there is no gold to read: build it first")
    locations = warehouse.locations.read().select(
        "location_key", "city", *location_cols
    )
    return warehouse.daily.read().join(locations, "location_key", "left")


def temperature_dashboard(warehouse: Warehouse) -> DataFrame:
    """Return the average, minimum and maximum temperature per city and local date from the daily table."""
    return (
        read_daily_by_city(warehouse, "country")
        .dropna(subset=["observation_date", "city"])
        .select(
            *LOCATION_DAY_KEY,
            "city",
            "country",
            "avg_temp_celsius",
            "min_temp_celsius",
            "max_temp_celsius"
        )
    )
