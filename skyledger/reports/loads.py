"""Load reports: rejected rows, duplicates, revisions, late arrivals and key collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECONDS_PER_DAY,
    epoch_to_utc_date,
    timestamp_to_utc_date,
)
from skyledger.operators.merge import get_latest_per_key
from skyledger.operators.quantiles import median, build_ranked_histogram
from skyledger.operators.rules import (
    filter_valid_rows,
    fails_any_rule,
    failed_rule_names,
    not_null,
    filter_invalid_rows,
)
from skyledger.plans.silver import flatten_observations
from skyledger.weather import BATCH_KEY, RULES, SILVER_COLUMNS, SILVER_KEY, location_key


def batch_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the bronze rows per batch that a load would quarantine, supersede, apply as updates or insert."""
    observations = flatten_observations(bronze)
    batch_counts = observations.groupBy("batch_id").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(fails_any_rule(RULES)).alias("quarantined"),
    )
    candidates = filter_valid_rows(observations, RULES).select(*SILVER_KEY, *BATCH_KEY)
    upsert_counts = (
        get_latest_per_key(candidates, SILVER_KEY, ["ingestion_timestamp", "batch_id"])
        .join(
            silver.select(*SILVER_KEY, F.lit(True).alias("stored")),
            list(SILVER_KEY),
            "left",
        )
        .groupBy("batch_id")
        .agg(
            F.count("stored").alias("updated"),
            F.count_if(F.isnull("stored")).alias("inserted"),
        )
    )
    superseded = (
        F.col("bronze_rows")
        - F.col("quarantined")
        - F.col("updated")
        - F.col("inserted")
    )
    return (
        batch_counts.join(upsert_counts, "batch_id", "left")
        .fillna(0, ["updated", "inserted"])
        .select(
            "batch_id",
            "bronze_rows",
            "quarantined",
            superseded.alias("superseded"),
            "updated",
            "inserted",
        )
    )


def rule_failure_counts(bronze: DataFrame) -> DataFrame:
    """Count rejected rows per UTC ingestion date and rule, including how many fail only that rule.

    Rows are first aggregated by their combination of failures, so only the few distinct combinations are exploded.
    """
    observations = flatten_observations(bronze).withColumn(
        "ingestion_date", timestamp_to_utc_date("ingestion_timestamp")
    )
    null_columns = failed_rule_names({column: not_null(column) for column in RULES})
    rule = F.col("rule_name")
    row_count = F.col("rows")
    is_null = F.array_contains(F.split("missing", ","), rule)
    failures = (
        filter_invalid_rows(observations, RULES)
        .groupBy("ingestion_date", "failed_rules", null_columns.alias("missing"))
        .agg(F.count("*").alias("rows"))
        .withColumn("rule_name", F.explode(F.split("failed_rules", ",")))
        .groupBy("ingestion_date", "rule_name")
        .agg(
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_rows"),
            F.sum(F.when(is_null, 0).otherwise(row_count)).alias("out_of_range_rows"),
            F.sum(F.when(F.col("failed_rules") == rule, row_count).otherwise(0)).alias(
                "only_cause_rows"
            ),
        )
    )
    return (
        failures.join(observations.groupBy("ingestion_date").count(), "ingestion_date")
        .withColumn(
            "failure_share",
            (F.col("null_rows") + F.col("out_of_range_rows")) / F.col("count"),
        )
        .drop("count")
    )


def quarantine_review_sample(
    quarantined: DataFrame, sample_size: int = 20
) -> DataFrame:
    """Return a reproducible random sample of the distinct rejected rows for each failed rule.

    Rows are ranked by a hash of their values and the rule, so input order and duplicates do not affect the sample.
    Each task keeps only its top-ranked rows before the shuffle by rule.
    """
    failures = (
        filter_invalid_rows(quarantined.select(*SILVER_COLUMNS).distinct(), RULES)
        .withColumn("rule_name", F.explode(F.split("failed_rules", ",")))
        .withColumn("lot", F.xxhash64("rule_name", *SILVER_COLUMNS))
    )
    sample_window = Window.partitionBy("rule_name").orderBy("lot", *SILVER_COLUMNS)
    return (
        failures.withColumn("sample_no", F.row_number().over(sample_window))
        .filter(F.col("sample_no") <= sample_size)
        .join(
            failures.groupBy("rule_name").agg(F.count("*").alias("population")),
            "rule_name",
        )
        .select(
            "rule_name",
            F.col("sample_no").cast("bigint"),
            "population",
            *SILVER_COLUMNS,
        )
    )


def name_collision_audit(bronze: DataFrame) -> DataFrame:
    """Find shared location names that collide on the silver key, and count the readings lost as a result."""
    valid = filter_valid_rows(flatten_observations(bronze), RULES)
    collisions = (
        valid.groupBy(*SILVER_KEY)
        .agg(F.count_distinct("region", "country").alias("places"))
        .filter(F.col("places") > 1)
        .groupBy("name")
        .agg(
            F.count("*").alias("colliding_keys"),
            F.sum(F.col("places") - 1).alias("lost_readings"),
        )
    )
    location_counts = (
        valid.groupBy("name", "country")
        .agg(F.count_distinct("region").alias("regions"))
        .groupBy("name")
        .agg(F.sum("regions").alias("places"), F.count("*").alias("countries"))
    )
    return location_counts.join(collisions, "name")


def revised_readings(bronze: DataFrame) -> DataFrame:
    """Find readings delivered with differing temperature or rainfall, and return their first and final values."""
    value_columns = ("temp_celsius", "precipitation_mm")
    delivery = F.struct("ingestion_timestamp", "batch_id", *value_columns)
    versions = ("first", "final")
    return (
        filter_valid_rows(flatten_observations(bronze), RULES)
        .groupBy("last_updated_epoch", location_key(), *value_columns)
        .agg(
            F.count("*").alias("deliveries"),
            F.min(delivery).alias("first"),
            F.max(delivery).alias("final"),
        )
        .groupBy("location_key", "last_updated_epoch")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("first").alias("first"),
            F.max("final").alias("final"),
        )
        .filter(F.col("versions") > 1)
        .withColumns(
            {
                f"{version}_{column}": F.col(f"{version}.{column}")
                for column in value_columns
                for version in versions
            }
        )
        .withColumns(
            {
                f"{version}_ingested": F.col(f"{version}.ingestion_timestamp")
                for version in versions
            }
        )
        .drop(*versions)
    )


def late_arrivals(
    bronze: DataFrame, threshold_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return bronze ingestion lag and counts of late and redelivered readings per country and UTC reading date."""
    reading_key = ("last_updated_epoch", "name", "country")
    group_keys = ("country", "reading_date")
    epoch = F.col("last_updated_epoch")
    readings = (
        flatten_observations(bronze)
        .dropna(subset=reading_key)
        .groupBy(*reading_key)
        .agg(
            (F.unix_seconds(F.min("ingestion_timestamp")) - epoch).alias("lag"),
            (F.min("batch_id") != F.max("batch_id")).alias("redelivered"),
        )
        .withColumn("reading_date", epoch_to_utc_date(epoch))
    )
    return (
        build_ranked_histogram(
            readings, group_keys, "lag", F.count_if("redelivered").alias("redelivered")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("readings"),
            F.sum(
                F.when(F.col("lag") > threshold_seconds, F.col("frequency")).otherwise(
                    0
                )
            ).alias("late_readings"),
            F.sum("redelivered").alias("redelivered_readings"),
            median("lag").alias("median_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
