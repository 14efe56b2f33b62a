"""Weather API reports: reliability, forecast accuracy and backfill planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECONDS_PER_HOUR,
    parse_date,
    parse_local_date,
    epoch_to_period,
)
from skyledger.functions.keys import normalize_text
from skyledger.operators.merge import get_latest_per_key
from skyledger.operators.quantiles import percentile, build_ranked_histogram
from skyledger.operators.series import with_window
from skyledger.operators.summary import mean
from skyledger.plans.polling import deduplicate_watch_list
from skyledger.reports.readings import (
    BY_LOCATION,
    select_location_series,
    aggregate_by_location_day,
    explode_report_days,
    explode_report_hours,
)
from skyledger.reports.series import with_observed_temp
from skyledger.sources.service import FORECAST, HISTORY
from skyledger.weather import LOCATION_DAY_KEY

# Deduplication order: keep the latest forecast per key, breaking ties by highest temperature.
FORECAST_VERSION = ("ingestion_timestamp", "forecast_temp")

# HTTP status codes.
_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429
_HTTP_SERVER_ERRORS = (500, 502, 503, 504)


def api_reliability(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute attempt counts by outcome and exact response time percentiles per endpoint and UTC hour."""
    group_keys = ("endpoint", "hour_start")
    status = F.col("status")
    outcomes = {
        "ok": status == _HTTP_OK,
        "throttled": status == _HTTP_TOO_MANY_REQUESTS,
        "server_errors": status.isin(*_HTTP_SERVER_ERRORS),
        "network_errors": status.isNull(),
        "other_errors": ~status.isin(
            _HTTP_OK, _HTTP_TOO_MANY_REQUESTS, *_HTTP_SERVER_ERRORS
        ),
    }
    attempts = (
        responses.select("request_id", "attempt", "status", "elapsed_ms", "received_at")
        .distinct()
        .join(requests.select("request_id", "endpoint"), "request_id")
        .withColumn(
            "hour_start",
            F.timestamp_seconds(
                epoch_to_period(F.unix_seconds("received_at"), SECONDS_PER_HOUR)
                * SECONDS_PER_HOUR
            ),
        )
    )
    return (
        build_ranked_histogram(
            attempts,
            group_keys,
            "elapsed_ms",
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcomes.items()
            ),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("tries"),
            *(F.sum(name).alias(name) for name in outcomes),
            percentile("elapsed_ms", 50).alias("p50_ms"),
            percentile("elapsed_ms", 95).alias("p95_ms"),
        )
    )


def repeated_requests(requests: DataFrame) -> DataFrame:
    """Find locations and endpoints that waste API quota on duplicate requests within a batch."""
    return (
        requests.groupBy(
            "endpoint", normalize_text("q").alias("q"), "batch_id", "dt", "days"
        )
        .agg(F.count("*").alias("calls"))
        .groupBy("endpoint", "q")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(F.col("calls") - 1).alias("wasted_calls"),
        )
        .filter(F.col("wasted_calls") > 0)
    )


def history_request_plan(
    watch_list: DataFrame,
    silver: DataFrame,
    reports: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """List the requests needed to backfill days with no readings or history report, per watch list location."""
    start_date = F.greatest("added_on", F.lit(first_day))
    expected_days = (
        deduplicate_watch_list(watch_list)
        .filter(start_date <= last_day)
        .select(
            "location_id",
            "q",
            F.explode(F.sequence(start_date, F.lit(last_day))).alias("dt"),
        )
    )
    observed_days = silver.select(
        "name", parse_local_date(F.col("last_updated")).alias("dt")
    )
    history_days = (
        reports.filter(F.col("endpoint") == HISTORY)
        .select(
            "location.name", F.explode("forecast.forecastday.date").alias("written")
        )
        .select("name", parse_date(F.col("written")).alias("dt"))
    )
    covered_days = (
        observed_days.union(history_days)
        .select(normalize_text("name").alias("q"), "dt")
        .distinct()
    )
    return expected_days.join(covered_days, ["q", "dt"], "left_anti").select(
        "location_id", "q", "dt"
    )


def forecast_temperatures(reports: DataFrame) -> DataFrame:
    """Extract each non-null daily mean temperature forecast as ``forecast_temp``."""
    return (
        explode_report_days(reports, FORECAST)
        .withColumn("forecast_temp", F.col("day.avgtemp_c"))
        .filter(F.isnotnull("forecast_temp"))
        .select(
            *LOCATION_DAY_KEY,
            "country",
            "lead_days",
            "ingestion_timestamp",
            "forecast_temp",
        )
    )


def _aggregate_forecast_errors(
    matched_forecasts: DataFrame, *group_keys: str
) -> DataFrame:
    error = F.col("forecast_temp") - F.col("observed_temp")
    return matched_forecasts.groupBy(*group_keys).agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def forecast_accuracy(reports: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute daily mean temperature forecast errors by country and lead time in days."""
    forecasts = get_latest_per_key(
        forecast_temperatures(reports),
        [*LOCATION_DAY_KEY, "lead_days"],
        FORECAST_VERSION,
    )
    observed_days = aggregate_by_location_day(
        silver, observed_temp=mean("temp_celsius")
    )
    return _aggregate_forecast_errors(
        forecasts.join(observed_days, list(LOCATION_DAY_KEY)), "country", "lead_days"
    )


def hourly_forecast_accuracy(
    reports: DataFrame, silver: DataFrame, bucket_hours: int = 6
) -> DataFrame:
    """Compute hourly temperature forecast errors by country and lead time bucket.

    Forecasts are scored at their exact epoch, regardless of UTC offset. Those in long observation gaps are dropped.
    """
    location_hour_key = ["location_key", "epoch"]
    lead_seconds = F.col("epoch") - F.unix_seconds("ingestion_timestamp")
    forecasts = (
        explode_report_hours(reports, FORECAST)
        .withColumnsRenamed({"time_epoch": "epoch", "temp_c": "forecast_temp"})
        .dropna(subset=["epoch", "forecast_temp"])
        .select(
            *location_hour_key,
            "country",
            *FORECAST_VERSION,
            (
                epoch_to_period(lead_seconds, bucket_hours * SECONDS_PER_HOUR)
                * bucket_hours
            ).alias("lead_hours"),
        )
    )
    latest_forecasts = get_latest_per_key(
        forecasts, [*location_hour_key, "lead_hours"], FORECAST_VERSION
    )
    matched_forecasts = with_observed_temp(latest_forecasts, silver).dropna(
        subset="observed_temp"
    )
    return _aggregate_forecast_errors(matched_forecasts, "country", "lead_hours")


def _next_reading_epochs(series: WindowSpec) -> dict[str, Column]:
    """Return window expressions for the epochs of the next reading and the next reading with rain.

    A running minimum in descending time order takes constant time per row, whereas a sliding frame
    would rescan every reading in the frame.
    """
    lookahead_window = series.orderBy(F.desc("epoch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rain_epoch = F.when(F.col("precipitation_mm") > 0, F.col("epoch"))
    return {
        "next_reading": F.min("epoch").over(lookahead_window),
        "next_rain": F.min(rain_epoch).over(lookahead_window),
    }


def rain_chance_calibration(
    silver: DataFrame, horizon_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compare the forecast chance of rain with whether rain followed, by country and 10 percent bucket."""
    chance_pct = F.col("chances_of_rain")
    horizon_end = F.col("epoch") + horizon_seconds
    rain_indicator = F.when(F.col("next_rain") <= horizon_end, 1).otherwise(0)
    readings = select_location_series(silver, "country", chance_pct, "precipitation_mm")
    return (
        with_window(
            readings, BY_LOCATION, "epoch", _next_reading_epochs, ahead=horizon_seconds
        )
        .filter(F.col("next_reading") <= horizon_end)
        .groupBy(
            "country",
            F.least(chance_pct - chance_pct % 10, F.lit(90)).alias("chance_band"),
        )
        .agg(
            F.count("*").alias("cases"),
            F.sum(rain_indicator).alias("wet_cases"),
            (F.avg(chance_pct) / 100).alias("mean_chance"),
            (F.avg((chance_pct - rain_indicator * 100) ** 2) / 100**2).alias(
                "brier_score"
            ),
        )
    )
