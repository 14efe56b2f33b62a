"""Location reports: attribute history, alias groups, rain systems and neighbour comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import decimal_sum
from skyledger.functions.keys import normalize_text
from skyledger.operators.components import with_component
from skyledger.operators.nearby import with_middle_values
from skyledger.operators.proximity import find_linked_cubes, add_spatial_index
from skyledger.operators.series import (
    find_equal_value_runs,
    with_next,
    with_running_total,
)
from skyledger.operators.summary import mean, total
from skyledger.plans.gold import build_location_dimension
from skyledger.reports.readings import aggregate_by_location_day
from skyledger.session import checkpoint_eagerly
from skyledger.weather import LOCATION_DAY_KEY


def location_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each city's region, coordinates and time zone, versioned from 1."""
    city_key = ("name", "country")
    tracked_columns = ("region", "latitude", "longitude", "timezone_id")
    periods = checkpoint_eagerly(
        find_equal_value_runs(silver, city_key, "last_updated_epoch", tracked_columns)
    )
    versions = with_running_total(periods, city_key, "run_start", F.lit(1))
    return with_next(versions, city_key, "run_start").select(
        *city_key,
        F.col("running_total").alias("version"),
        *tracked_columns,
        F.col("run_start").alias("valid_from_epoch"),
        F.col("next_run_start").alias("valid_to_epoch"),
        F.isnull("next_run_start").alias("is_current"),
        F.col("run_rows").alias("readings"),
    )


def location_alias_groups(silver: DataFrame, radius_km: float = 1) -> DataFrame:
    """Group location keys transitively linked by proximity or by the same country and normalized name.

    Graph edges link spatial index cubes to each other and to names, never one location to another.
    """
    locations = checkpoint_eagerly(
        add_spatial_index(build_location_dimension(silver), radius_km)
    )
    name_key = F.to_json(F.array("country", normalize_text("city")))
    edges = find_linked_cubes(locations).union(locations.select("cube", name_key))
    components = with_component(
        locations.select("location_key", "city", "cube"), "cube", edges
    )
    # Checkpointing makes the groups a plain join input, which lets Spark split a skewed partition.
    groups = checkpoint_eagerly(
        components.groupBy("component").agg(
            F.min("location_key").alias("group_key"), F.count("*").alias("group_size")
        )
    )
    return components.join(groups, "component").select(
        "location_key", "city", "group_key", "group_size"
    )


def _get_location_coordinates(silver: DataFrame) -> DataFrame:
    return build_location_dimension(silver).select(
        "location_key", "latitude", "longitude"
    )


def rain_systems(
    silver: DataFrame, min_rain_mm: float = 5, radius_km: float = 30
) -> DataFrame:
    """Return the extent, duration and rainfall of each cluster of wet days connected in space and time."""
    wet_days = aggregate_by_location_day(silver, rain=total("precipitation_mm")).filter(
        F.col("rain") >= min_rain_mm
    )
    indexed_days = checkpoint_eagerly(
        add_spatial_index(
            wet_days.join(_get_location_coordinates(silver), "location_key"),
            radius_km,
            step=F.unix_date("observation_date"),
        )
    )
    return (
        with_component(indexed_days, "cube", find_linked_cubes(indexed_days))
        .groupBy("component", "location_key")
        .agg(
            F.min("observation_date").alias("first"),
            F.max("observation_date").alias("last"),
            F.count("*").alias("days"),
            decimal_sum("rain").alias("rain"),
        )
        .groupBy("component")
        .agg(
            F.min("first").alias("start_date"),
            F.min_by("location_key", F.struct("first", "location_key")).alias(
                "first_location_key"
            ),
            F.max("last").alias("end_date"),
            F.sum("days").alias("wet_days"),
            F.count("*").alias("locations"),
            decimal_sum("rain").alias("total_rain_mm"),
        )
        .drop("component")
    )


def neighbour_check(
    silver: DataFrame, radius_km: float = 30, max_deviation_celsius: float = 5
) -> DataFrame:
    """Compare each location's daily mean temperature with the median of its neighbours' means.

    Means are scaled to whole hundredths of a degree. The three middle values of a neighbourhood are
    enough to derive the leave-one-out median for each of its locations.
    """
    locations = checkpoint_eagerly(
        add_spatial_index(_get_location_coordinates(silver), radius_km)
    )
    daily_means = checkpoint_eagerly(
        aggregate_by_location_day(
            silver, avg_temp_celsius=mean("temp_celsius", rounded=True)
        )
        .join(locations.select("location_key", "site"), "location_key")
        .withColumns(
            {
                "day": F.unix_date("observation_date"),
                "value": F.rint(F.col("avg_temp_celsius") * 100),
            }
        )
    )
    # Excluding a location's own value shifts every higher value down by one rank.
    value, low, middle, high = map(F.col, ("value", "low", "middle", "high"))
    lower_median = F.when(value > low, low).otherwise(middle)
    upper_median = (
        F.when(F.col("neighbours") % 2 == 1, lower_median)
        .when(value > middle, middle)
        .otherwise(high)
    )
    median = (lower_median + upper_median) / 2
    return (
        with_middle_values(daily_means, locations)
        .withColumn("neighbours", F.col("everyone") - 1)
        .filter(F.col("neighbours") >= 2)
        .select(
            *LOCATION_DAY_KEY,
            "avg_temp_celsius",
            "neighbours",
            (median / 100).alias("neighbour_median"),
            (F.abs(value - median) > 100 * max_deviation_celsius).alias("suspect"),
        )
    )
