"""Entry points that run each report against a data directory. Each takes ``(spark, data_dir)``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import (
    dashboards,
    feeds,
    integrity,
    loads,
    operations,
    places,
    profiles,
    series,
    service,
)
from skyledger.session import make_scratch_path, repartition_across_cores
from skyledger.sources.inputs import (
    BRONZE,
    DAY_REPORTS,
    FACTS,
    FILE_REGISTER,
    PAYLOADS,
    QUALITY_LOG,
    QUARANTINE,
    REPLIES,
    REQUESTS,
    RUN_LOG,
    SILVER,
    WATCH_LIST,
    read_input,
    read_inputs,
)
from skyledger.sources.table import Table


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum temperature per city and day."""
    return dashboards.temperature_trends(read_input(spark, data_dir, SILVER))


def rain_and_wind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall and peak wind per city over the whole period."""
    return dashboards.rain_and_wind_summary(read_input(spark, data_dir, SILVER))


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weather condition per country and month."""
    return dashboards.condition_mix(read_input(spark, data_dir, SILVER))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly weather by region, by country and overall."""
    return dashboards.monthly_rollup(read_input(spark, data_dir, SILVER))


def rolling_week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day temperature, rain and wind metrics, plus cumulative rainfall."""
    return dashboards.rolling_week_trends(read_input(spark, data_dir, SILVER))


def extreme_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spells of heat, frost, heavy rain and gales."""
    return dashboards.extreme_weather_spells(read_input(spark, data_dir, SILVER))


def daily_extremes_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three hottest, coldest, wettest and windiest locations per country and day."""
    return dashboards.daily_extremes_ranking(read_input(spark, data_dir, SILVER))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's temperature against the location's previous two weeks."""
    return dashboards.temperature_anomalies(read_input(spark, data_dir, SILVER))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind readings by location and direction."""
    return dashboards.wind_rose(read_input(spark, data_dir, SILVER))


def air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak fine particulate matter per city and day, from a bronze-only field."""
    return dashboards.air_quality_daily(read_input(spark, data_dir, BRONZE))


def watch_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watch list locations are active, stale or never observed."""
    return feeds.watch_list_coverage(*read_inputs(spark, data_dir, WATCH_LIST, SILVER))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day between readings."""
    return feeds.observation_gaps(read_input(spark, data_dir, SILVER))


def local_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose local time string does not match their epoch and time zone."""
    return feeds.local_time_audit(read_input(spark, data_dir, SILVER))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with an unchanged temperature."""
    return feeds.stuck_sensor_runs(read_input(spark, data_dir, SILVER))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that differ sharply from both adjacent readings."""
    return feeds.temperature_spikes(read_input(spark, data_dir, SILVER))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature and pressure to an hourly grid."""
    return series.hourly_resample(read_input(spark, data_dir, SILVER))


def time_weighted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperature and solar energy, time-weighted to avoid bias from uneven polling."""
    return series.time_weighted_daily(read_input(spark, data_dir, SILVER))


def fill_gaps_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily series from readings, filling missing days from history reports."""
    return series.fill_gaps_from_history(
        *read_inputs(spark, data_dir, SILVER, DAY_REPORTS)
    )


def api_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throttling, errors and response times by endpoint and hour."""
    return service.api_reliability(*read_inputs(spark, data_dir, REQUESTS, REPLIES))


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and endpoints with duplicate requests within a batch."""
    return service.repeated_requests(read_input(spark, data_dir, REQUESTS))


def history_request_plan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 9),
    last_day: date = date(2024, 4, 7),
) -> DataFrame:
    """List the history requests needed to backfill a date range for every watch list location."""
    watch_list, silver, reports = read_inputs(
        spark, data_dir, WATCH_LIST, SILVER, DAY_REPORTS
    )
    return service.history_request_plan(
        watch_list, silver, reports, first_day, last_day
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecast errors by country and lead time in days."""
    return service.forecast_accuracy(*read_inputs(spark, data_dir, DAY_REPORTS, SILVER))


def hourly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly forecast errors by country and lead time in hours."""
    return service.hourly_forecast_accuracy(
        *read_inputs(spark, data_dir, DAY_REPORTS, SILVER)
    )


def rain_chance_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast chance of rain with subsequently observed rain."""
    return service.rain_chance_calibration(read_input(spark, data_dir, SILVER))


def batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts, quarantine count and latency of every logged batch."""
    return operations.batch_health(
        *read_inputs(spark, data_dir, RUN_LOG, QUALITY_LOG, SILVER, QUARANTINE, FACTS)
    )


def unaudited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored batches whose logs are missing a successful run or a quality check."""
    return operations.unaudited_batches(
        *read_inputs(spark, data_dir, RUN_LOG, QUALITY_LOG, SILVER, QUARANTINE, FACTS)
    )


def storage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's live file count and size in bytes by day."""
    return operations.storage_by_day(read_input(spark, data_dir, FILE_REGISTER))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's bronze rows by load outcome."""
    return loads.batch_reconciliation(*read_inputs(spark, data_dir, BRONZE, SILVER))


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per validation rule and day."""
    return loads.rule_failure_counts(read_input(spark, data_dir, BRONZE))


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 quarantined rows for each failed validation rule."""
    return loads.quarantine_review_sample(read_input(spark, data_dir, QUARANTINE))


def name_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that overwrite each other's readings because they share a name."""
    return loads.name_collision_audit(read_input(spark, data_dir, BRONZE))


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were redelivered with different values."""
    return loads.revised_readings(read_input(spark, data_dir, BRONZE))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag and redeliveries by country and day."""
    return loads.late_arrivals(read_input(spark, data_dir, BRONZE))


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the fact table."""
    return integrity.duplicate_fact_keys(read_input(spark, data_dir, FACTS))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose location or condition is missing from the dimensions."""
    return integrity.orphan_facts(*read_inputs(spark, data_dir, FACTS, SILVER))


def gold_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver readings that are missing or stale in the fact table, per batch."""
    return integrity.gold_backlog(*read_inputs(spark, data_dir, SILVER, FACTS))


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema across all landed payloads."""
    return profiles.payload_schema(
        repartition_across_cores(read_input(spark, data_dir, PAYLOADS))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload schema changes between consecutive batches."""
    return profiles.schema_drift(
        repartition_across_cores(read_input(spark, data_dir, PAYLOADS))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every numeric bronze field."""
    return profiles.column_profile(read_input(spark, data_dir, BRONZE))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, gust and rainfall quantiles per country."""
    return profiles.weather_quantiles(read_input(spark, data_dir, BRONZE))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a scratch table, then estimate distinct cities and readings per day and week."""
    sketch_table = Table(spark, make_scratch_path(spark, "daily-sketches"))
    sketch_table.replace(profiles.daily_sketches(read_input(spark, data_dir, BRONZE)))
    return profiles.distinct_readings(sketch_table.read())


def approx_most_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that account for approximately 1 percent of all polls or more."""
    return profiles.most_polled(read_input(spark, data_dir, BRONZE))


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each city's attributes."""
    return places.location_history(read_input(spark, data_dir, SILVER))


def location_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location keys that refer to the same place."""
    return places.location_alias_groups(read_input(spark, data_dir, SILVER))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rainfall across neighbouring locations and consecutive days."""
    return places.rain_systems(read_input(spark, data_dir, SILVER))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's daily temperature with those of its neighbours within 30 km."""
    return places.neighbour_check(read_input(spark, data_dir, SILVER))
