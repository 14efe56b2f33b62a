"""Weather summaries for dashboards.

Each summary first aggregates the readings to one row per location and day or month. Window functions run only
over those rows, so window size is bounded by the date range regardless of how often a location reports.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import parse_local_date
from skyledger.operators.json_columns import Field
from skyledger.operators.merge import get_latest_per_key
from skyledger.operators.rules import filter_valid_rows, non_negative
from skyledger.operators.series import aggregate_runs
from skyledger.operators.summary import (
    PartialAggregate,
    max_of,
    min_of,
    mean,
    build_measure_columns,
    row_count,
    summarise,
    total,
    build_partial_aggregates,
)
from skyledger.plans.gold import build_condition_dimension
from skyledger.plans.silver import flatten_observations
from skyledger.reports.readings import select_dated_readings, aggregate_by_location_day
from skyledger.weather import LOCATION_DAY_KEY, RULES, SILVER_VERSION, location_key

HEAT_CELSIUS = 30
FROST_CELSIUS = 0
HEAVY_RAIN_MM = 10
GALE_KPH = 62

# The eight sectors of the wind rose, clockwise.
_COMPASS_DIRECTIONS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _city() -> Column:
    return F.col("name").alias("city")


def _month() -> Column:
    return F.trunc("observation_date", "month").alias("month_start")


def _location_day_window() -> WindowSpec:
    return Window.partitionBy("location_key").orderBy("day_number")


def temperature_trends(silver: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum temperature per city and local date."""
    return aggregate_by_location_day(
        silver,
        _city(),
        "country",
        avg_temp_celsius=mean("temp_celsius", rounded=True),
        min_temp_celsius=min_of("temp_celsius"),
        max_temp_celsius=max_of("temp_celsius"),
    )


def rain_and_wind_summary(silver: DataFrame) -> DataFrame:
    """Return each city's total rainfall, peak wind speed and number of days with readings."""
    measures = {
        "cumulative_rain_mm": total("precipitation_mm", rounded=True),
        "peak_wind_kph": max_of("wind_speed", rounded=True),
    }
    return (
        silver.groupBy(
            location_key(),
            _city(),
            "country",
            parse_local_date(F.col("last_updated")).alias("day"),
        )
        .agg(*build_partial_aggregates(measures))
        .groupBy("location_key", "city", "country")
        .agg(
            *build_measure_columns(measures, PartialAggregate.of_totals),
            F.count("day").alias("days"),
        )
    )


def condition_mix(silver: DataFrame) -> DataFrame:
    """Return the frequency and location count of each weather condition per country and month."""
    keys = ("country", "month_start", "condition_code")
    return (
        select_dated_readings(silver)
        .groupBy("location_key", "country", "condition_code", _month())
        .agg(F.count("*").alias("readings"))
        .groupBy(*keys)
        .agg(F.sum("readings").alias("readings"), F.count("*").alias("locations"))
        .withColumn(
            "share",
            F.col("readings")
            / F.sum("readings").over(Window.partitionBy("country", "month_start")),
        )
        .join(build_condition_dimension(silver), "condition_code")
        .select(*keys, "condition_text", "readings", "locations", "share")
    )


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Roll up monthly weather metrics by region, by country and across all locations.

    Each location's wet days are tracked in a bitmask, one bit per day of the month, to avoid a distinct count.
    """
    keys = ("month_start", "country", "region")
    measures = {
        "avg_temp_celsius": mean("temp_celsius", rounded=True),
        "min_temp_celsius": min_of("temp_celsius"),
        "max_temp_celsius": max_of("temp_celsius"),
        "peak_wind_kph": max_of("wind_speed"),
    }
    wet_day_bit = F.when(
        F.col("precipitation_mm") > 0, F.expr("shiftleft(1L, day(observation_date))")
    ).otherwise(0)
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("region") == 1, "country")
        .otherwise("region")
    )
    return (
        select_dated_readings(silver)
        .groupBy("location_key", "country", "region", _month())
        .agg(
            *build_partial_aggregates(measures),
            F.count("*").alias("readings"),
            F.bit_count(F.bit_or(wet_day_bit)).alias("wet_days"),
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("readings").alias("readings"),
            F.count("*").alias("locations"),
            F.sum("wet_days").alias("wet_days"),
            *build_measure_columns(measures, PartialAggregate.of_totals),
        )
        .select(
            "month_start",
            "level",
            "country",
            "region",
            "readings",
            "locations",
            "wet_days",
            *measures,
        )
    )


def rolling_week_trends(silver: DataFrame) -> DataFrame:
    """Return rolling 7-day temperature, rainfall and peak wind, plus cumulative rainfall, per location and day."""
    rain = total("precipitation_mm", rounded=True)
    weekly_measures = {
        "week_avg_temp_celsius": mean("temp_celsius", rounded=True),
        "week_rain_mm": rain,
        "week_peak_wind_kph": max_of("wind_speed", rounded=True),
    }
    cumulative_window = _location_day_window()
    week_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    return (
        select_dated_readings(silver)
        .groupBy(*LOCATION_DAY_KEY)
        .agg(*build_partial_aggregates(weekly_measures))
        .withColumn("day_number", F.unix_date("observation_date"))
        .select(
            *LOCATION_DAY_KEY,
            F.count("*").over(week_window).alias("days_in_week"),
            *build_measure_columns(
                weekly_measures, lambda agg: agg.of_totals().over(week_window)
            ),
            *build_measure_columns(
                {"cumulative_rain_mm": rain},
                lambda agg: agg.of_totals().over(cumulative_window),
            ),
        )
    )


def extreme_weather_spells(silver: DataFrame) -> DataFrame:
    """Find runs of consecutive days with heat, frost, heavy rain or gales at each location."""
    daily_metrics = aggregate_by_location_day(
        silver,
        heat=max_of("temp_celsius"),
        frost=min_of("temp_celsius"),
        heavy_rain=total("precipitation_mm"),
        gale=max_of("gust_speed"),
    )
    predicates = {
        "heat": F.col("heat") >= HEAT_CELSIUS,
        "frost": F.col("frost") < FROST_CELSIUS,
        "heavy_rain": F.col("heavy_rain") >= HEAVY_RAIN_MM,
        "gale": F.col("gale") >= GALE_KPH,
    }
    extreme_days = (
        daily_metrics.withColumns(
            {
                kind: F.when(is_extreme, F.col(kind))
                for kind, is_extreme in predicates.items()
            }
        )
        .unpivot(list(LOCATION_DAY_KEY), list(predicates), "kind", "value")
        .filter(F.isnotnull("value"))
    )
    return aggregate_runs(
        extreme_days,
        ["location_key", "kind"],
        "observation_date",
        lambda previous: F.datediff("observation_date", previous("observation_date"))
        == 1,
        F.min("observation_date").alias("start_date"),
        F.max("observation_date").alias("end_date"),
        F.count("*").alias("days"),
        F.when(F.col("kind") == "frost", F.min("value"))
        .otherwise(F.max("value"))
        .alias("peak_value"),
    )


def daily_extremes_ranking(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the hottest, coldest, wettest and windiest locations per country and day.

    Spark applies the top-N limit within each task before shuffling by country.
    """
    categories = {
        "hottest": max_of("temp_celsius"),
        "coldest": min_of("temp_celsius"),
        "wettest": total("precipitation_mm"),
        "windiest": max_of("wind_speed"),
    }
    partition_keys = ("country", "observation_date", "category")
    category = F.col("category")
    measure = F.col("measure")
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("merit"), "location_key"
    )
    return (
        aggregate_by_location_day(silver, _city(), "country", **categories)
        .unpivot(
            [*LOCATION_DAY_KEY, "city", "country"],
            list(categories),
            "category",
            "measure",
        )
        .filter((category != "wettest") | (measure > 0))
        .withColumn("merit", F.when(category == "coldest", -measure).otherwise(measure))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            *partition_keys,
            F.col("rank_no").cast("bigint"),
            "location_key",
            "city",
            "measure",
        )
    )


def temperature_anomalies(
    silver: DataFrame, baseline_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compute the z-score of each day's mean temperature against the location's trailing baseline."""
    baseline_window = _location_day_window().rangeBetween(-baseline_days, -1)
    temp = F.col("avg_temp_celsius")
    return (
        aggregate_by_location_day(
            silver, avg_temp_celsius=mean("temp_celsius", rounded=True)
        )
        .withColumn("day_number", F.unix_date("observation_date"))
        .select(
            *LOCATION_DAY_KEY,
            temp,
            F.count("*").over(baseline_window).alias("baseline_days"),
            F.avg(temp).over(baseline_window).alias("baseline_mean"),
            F.stddev_samp(temp).over(baseline_window).alias("baseline_stddev"),
        )
        .filter(F.col("baseline_days") >= min_days)
        .withColumn(
            "z_score", F.try_divide(temp - F.col("baseline_mean"), "baseline_stddev")
        )
    )


def wind_rose(silver: DataFrame) -> DataFrame:
    """Return wind frequency, mean speed and peak gust per location and sector (eight directions plus calm)."""
    sector_index = F.rint(F.col("wind_degree") * len(_COMPASS_DIRECTIONS) / 360).cast(
        "int"
    ) % len(_COMPASS_DIRECTIONS)
    sector = F.when(F.col("wind_speed") == 0, "calm").otherwise(
        F.lit(_COMPASS_DIRECTIONS)[sector_index]
    )
    measures = {
        "readings": row_count(),
        "avg_wind_kph": mean("wind_speed"),
        "max_gust_kph": max_of("gust_speed"),
    }
    share = F.col("readings") / F.sum("readings").over(
        Window.partitionBy("location_key")
    )
    return summarise(silver, [location_key(), sector.alias("sector")], measures).select(
        "location_key",
        "sector",
        "readings",
        share.alias("share"),
        "avg_wind_kph",
        "max_gust_kph",
    )


def air_quality_daily(bronze: DataFrame) -> DataFrame:
    """Return mean and peak PM2.5 per location and local date. Uses bronze because silver lacks the field.

    Readings are deduplicated to the latest valid delivery that has a PM2.5 value.
    """
    pm2_5 = Field("pm2_5", "double", "current.air_quality.pm2_5")
    valid = filter_valid_rows(
        flatten_observations(bronze, pm2_5),
        RULES | {pm2_5.name: non_negative(pm2_5.name)},
    )
    reading_key = ("last_updated_epoch", "name", "region", "country")
    version_columns = (*SILVER_VERSION, pm2_5.name, "last_updated")
    return aggregate_by_location_day(
        get_latest_per_key(
            valid.select(*reading_key, *version_columns), reading_key, version_columns
        ),
        _city(),
        readings=row_count(),
        avg_pm2_5=mean(pm2_5.name, rounded=True),
        max_pm2_5=max_of(pm2_5.name),
    )
