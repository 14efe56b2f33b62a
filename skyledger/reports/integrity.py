"""Integrity checks for the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import repeated_keys
from skyledger.plans.gold import to_facts
from skyledger.session import broadcast_if_small
from skyledger.weather import FACT_COLUMNS, FACT_KEY, location_key


def duplicate_fact_keys(facts: DataFrame) -> DataFrame:
    """Find duplicate fact keys and count the distinct ``versions`` of each.

    Duplicates are detected from the key columns alone. If there are few, Spark filters on them right after the scan
    and shuffles only the matching rows; otherwise partial aggregation collapses exact duplicates before any shuffle.
    """
    duplicate_keys = broadcast_if_small(repeated_keys(facts, FACT_KEY))
    return (
        facts.groupBy(*FACT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .join(duplicate_keys, list(FACT_KEY), "left_semi")
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
    )


def _find_orphan_keys(
    facts: DataFrame, dimension: DataFrame, dimension_name: str
) -> DataFrame:
    (key,) = dimension.columns
    return (
        facts.groupBy(key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("observation_epoch").alias("first_epoch"),
            F.max("observation_epoch").alias("last_epoch"),
        )
        .join(dimension, key, "left_anti")
        .select(
            F.lit(dimension_name).alias("dimension_name"),
            F.col(key).cast("string").alias("missing_key"),
            "*",
        )
        .drop(key)
    )


def orphan_facts(facts: DataFrame, silver: DataFrame) -> DataFrame:
    """Find location and condition keys in the fact table that would be missing from dimensions rebuilt from silver."""
    locations = (
        silver.select("name", "region", "country").distinct().select(location_key())
    )
    conditions = silver.select("condition_code").distinct()
    return _find_orphan_keys(facts, locations, "dim_location").union(
        _find_orphan_keys(facts, conditions, "dim_weather_condition")
    )


def gold_backlog(silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Find batches with silver readings that are missing or outdated in the fact table."""
    fact_versions = facts.groupBy(*FACT_KEY).agg(
        F.max("ingestion_timestamp").alias("stored_version")
    )
    return (
        to_facts(silver)
        .join(fact_versions, list(FACT_KEY), "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.isnull("stored_version")).alias("missing_facts"),
            F.count_if(F.col("stored_version") < F.col("ingestion_timestamp")).alias(
                "outdated_facts"
            ),
        )
        .filter(F.col("missing_facts") + F.col("outdated_facts") > 0)
    )
