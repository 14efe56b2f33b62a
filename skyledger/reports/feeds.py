"""Checks for issues in a location's feed that row-level validation cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_valid_epoch,
    epoch_to_period,
    parse_timestamp_ntz,
)
from skyledger.functions.exact import exceeds_by
from skyledger.functions.keys import normalize_text
from skyledger.operators.series import find_equal_value_runs, with_window
from skyledger.plans.polling import deduplicate_watch_list
from skyledger.reports.readings import BY_LOCATION, select_location_series

# IANA names that Java does not list. Spark supports all of them except ROC, a legacy alias for Asia/Taipei.
_ZONES_MISSING_FROM_JAVA = ("EST", "GMT+0", "GMT-0", "HST", "MST", "ROC")
_COORDINATES_PATTERN = r"\A([-+]?\d+(?:\.\d+)?) *, *([-+]?\d+(?:\.\d+)?)\z"


def _latest_epoch(silver: DataFrame) -> Column:
    return silver.agg(F.max("last_updated_epoch")).scalar()


def observation_gaps(
    silver: DataFrame, threshold_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find gaps in each location's readings, including those still open as of the table's latest reading.

    Only gaps longer than ``threshold_seconds`` are reported. These cannot fit inside a time bucket of that
    length, so only the first and last reading of each bucket are needed.
    """
    return (
        select_location_series(silver, F.col("name").alias("city"))
        .groupBy(
            "location_key",
            "city",
            epoch_to_period(F.col("epoch"), threshold_seconds).alias("period"),
        )
        .agg(F.min("epoch").alias("first"), F.max("epoch").alias("from_epoch"))
        .withColumn(
            "resumed",
            F.lead("first").over(Window.partitionBy("location_key").orderBy("period")),
        )
        .withColumn("to_epoch", F.coalesce("resumed", _latest_epoch(silver)))
        .withColumn("gap_seconds", F.col("to_epoch") - F.col("from_epoch"))
        .filter(F.col("gap_seconds") > threshold_seconds)
        .select(
            "location_key",
            "from_epoch",
            "to_epoch",
            "city",
            "gap_seconds",
            F.isnull("resumed").alias("ongoing"),
        )
    )


def _parse_location_query(query: Column) -> Column:
    """Parse a watch list query as coordinates if it matches "lat,lon", otherwise as a location name."""
    latitude, longitude = (
        F.regexp_extract(query, _COORDINATES_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return _place(F.when(latitude.isNull(), query), latitude, longitude)


def _place(
    name: Column | None = None,
    latitude: Column | None = None,
    longitude: Column | None = None,
) -> Column:
    return F.struct(F.lit(name), F.lit(latitude), F.lit(longitude)).cast(
        "struct<name string, lat double, lon double>"
    )


def watch_list_coverage(
    watch_list: DataFrame, silver: DataFrame, max_age_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Classify each watch list location as reporting, silent or never seen, matching on name or coordinates."""
    join_keys = F.array(
        _place(name=normalize_text("name")),
        _place(latitude=F.col("latitude"), longitude=F.col("longitude")),
    )
    reading_stats = (
        silver.groupBy("name", "latitude", "longitude")
        .agg(
            F.count("*").alias("readings"),
            F.max("last_updated_epoch").alias("last_epoch"),
        )
        .withColumn("place", F.explode(join_keys))
        .groupBy("place")
        .agg(
            F.sum("readings").alias("readings"), F.max("last_epoch").alias("last_epoch")
        )
    )
    status = (
        F.when(F.isnull("last_epoch"), "never_seen")
        .when(_latest_epoch(silver) - F.col("last_epoch") > max_age_seconds, "silent")
        .otherwise("reporting")
    )
    return (
        deduplicate_watch_list(watch_list)
        .withColumn("place", _parse_location_query(F.col("q")))
        .join(reading_stats, "place", "left")
        .fillna(0, "readings")
        .select("location_id", "q", "readings", "last_epoch", status.alias("status"))
    )


def _get_zone_names(spark: SparkSession) -> list[str]:
    """Return the IANA time zone names. Spark itself would also accept offsets and many abbreviations."""
    (java_zone_ids,) = spark.sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()
    names = [
        name
        for name in java_zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    ]
    return sorted({*names, *_ZONES_MISSING_FROM_JAVA})


def _epoch_to_local_time(epoch: Column, zone: Column, zone_names: list[str]) -> Column:
    """Convert an epoch to local time. Returns null for an unknown time zone or invalid epoch."""
    utc_time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=epoch
    )
    spark_zone = F.when(zone == "ROC", "Asia/Taipei").otherwise(zone)
    return F.when(
        zone.isin(zone_names) & is_valid_epoch(epoch),
        F.convert_timezone(F.lit("UTC"), spark_zone, utc_time),
    )


def local_time_audit(silver: DataFrame) -> DataFrame:
    """Find readings whose local time string is unparseable or inconsistent with their epoch and time zone."""
    local_time = _epoch_to_local_time(
        F.col("last_updated_epoch"),
        F.col("timezone_id"),
        _get_zone_names(silver.sparkSession),
    )
    # The single-row generator prevents the filter below from repeatedly evaluating both timestamp expressions.
    times = F.inline(
        F.array(
            F.struct(
                parse_timestamp_ntz(F.col("last_updated")).alias("stated_time"),
                local_time.alias("zoned"),
            )
        )
    )
    stated = F.col("stated_time")
    expected = F.col("expected_time")
    problem = (
        F.when(stated.isNull(), "unreadable_time")
        .when(expected.isNull(), "unknown_zone")
        .when(stated != expected, "mismatch")
    )
    return (
        silver.select("name", "last_updated_epoch", times)
        .withColumn(
            "expected_time", F.col("zoned") - F.make_dt_interval(secs=F.second("zoned"))
        )
        .select(
            "name",
            "last_updated_epoch",
            problem.alias("problem"),
            stated,
            expected,
            epoch_to_period((stated - expected).cast("bigint"), 60).alias(
                "difference_minutes"
            ),
            (stated.cast("date") != expected.cast("date")).alias("wrong_day"),
        )
        .filter(F.isnotnull("problem"))
    )


def stuck_sensor_runs(
    silver: DataFrame, min_readings: int = 4, min_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find long runs of consecutive readings with an identical temperature."""
    return (
        find_equal_value_runs(
            select_location_series(silver, "temp_celsius"),
            BY_LOCATION,
            "epoch",
            ["temp_celsius"],
            least_rows=min_readings,
        )
        .filter(F.col("run_end") - F.col("run_start") >= min_seconds)
        .withColumnsRenamed(
            {"run_start": "from_epoch", "run_end": "to_epoch", "run_rows": "readings"}
        )
        .select("location_key", "from_epoch", "to_epoch", "readings", "temp_celsius")
    )


def _adjacent_readings(in_order: WindowSpec) -> dict[str, Column]:
    return {
        "previous_temp": F.lag("temp_celsius").over(in_order),
        "next_temp": F.lead("temp_celsius").over(in_order),
        "previous_epoch": F.lag("epoch").over(in_order),
        "next_epoch": F.lead("epoch").over(in_order),
    }


def temperature_spikes(
    silver: DataFrame,
    threshold_celsius: int = 15,
    max_gap_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Find readings whose temperature is far above, or far below, both the previous and the next reading."""
    readings = select_location_series(silver, "temp_celsius")
    epoch = F.col("epoch")
    temp = F.col("temp_celsius")
    adjacent_temps = ("previous_temp", "next_temp")
    return (
        with_window(
            readings,
            BY_LOCATION,
            "epoch",
            _adjacent_readings,
            behind=max_gap_seconds,
            ahead=max_gap_seconds,
        )
        .filter(
            (epoch - F.col("previous_epoch") <= max_gap_seconds)
            & (F.col("next_epoch") - epoch <= max_gap_seconds)
        )
        .filter(
            exceeds_by(temp, F.greatest(*adjacent_temps), threshold_celsius)
            | exceeds_by(F.least(*adjacent_temps), temp, threshold_celsius)
        )
        .select(
            "location_key",
            epoch.alias("last_updated_epoch"),
            "temp_celsius",
            "previous_temp",
            "next_temp",
        )
    )
