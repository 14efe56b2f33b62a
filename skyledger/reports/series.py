"""Resampling, interpolation and gap filling for irregular time series."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_period,
    epoch_to_utc_date,
)
from skyledger.operators.merge import get_latest_per_key
from skyledger.operators.series import with_next, with_window
from skyledger.operators.summary import max_of, min_of, total
from skyledger.reports.readings import (
    BY_LOCATION,
    select_location_series,
    aggregate_by_location_day,
    explode_report_days,
)
from skyledger.sources.service import HISTORY
from skyledger.weather import LOCATION_DAY_KEY

MAX_INTERPOLATION_GAP = 13 * SECONDS_PER_HOUR
HOURS_PER_CHUNK = 10_000


def _interpolate_linear(
    target_epoch: Column,
    epoch: Column,
    value: Column,
    next_epoch: Column,
    next_value: Column,
) -> Column:
    return value + (next_value - value) * (
        (target_epoch - epoch) / (next_epoch - epoch)
    )


def hourly_resample(
    silver: DataFrame, max_gap_seconds: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample temperature and pressure hourly, interpolating only across gaps up to ``max_gap_seconds``.

    Each reading is exploded into the hours up to the next reading, which avoids joining a time grid.
    The hours are first split into chunks and repartitioned so that long gaps are processed in parallel.
    """
    value_columns = ("temp_celsius", "pressure")
    epoch, next_epoch, chunk_start, hour_epoch = map(
        F.col, ("epoch", "next_epoch", "lot", "hour_epoch")
    )
    start_epoch = F.ceil(epoch / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    end_epoch = F.coalesce(next_epoch - 1, epoch)
    chunk_seconds = HOURS_PER_CHUNK * SECONDS_PER_HOUR
    is_observed = hour_epoch == epoch
    can_interpolate = next_epoch - epoch <= max_gap_seconds
    method = (
        F.when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("gap")
    )

    def resample_column(name: str) -> Column:
        interpolated = _interpolate_linear(
            hour_epoch, epoch, F.col(name), next_epoch, F.col(f"next_{name}")
        )
        return (
            F.when(is_observed, F.col(name))
            .when(can_interpolate, interpolated)
            .alias(name)
        )

    return (
        with_next(
            select_location_series(silver, *value_columns),
            BY_LOCATION,
            "epoch",
            value_columns,
        )
        .filter(start_epoch <= end_epoch)
        .withColumn(
            "lot", F.explode(F.sequence(start_epoch, end_epoch, F.lit(chunk_seconds)))
        )
        # An explicit partition count stops AQE from coalescing partitions that look small before the explode.
        .repartition(
            int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "location_key",
            chunk_start,
        )
        .withColumn(
            "hour_epoch",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + chunk_seconds - 1, end_epoch),
                    F.lit(SECONDS_PER_HOUR),
                )
            ),
        )
        .select(
            "location_key",
            hour_epoch,
            method.alias("method"),
            *map(resample_column, value_columns),
        )
    )


def with_observed_temp(
    df: DataFrame, silver: DataFrame, max_gap_seconds: int = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Add the ``observed_temp`` at each row's ``location_key`` and ``epoch``, interpolated across short gaps only."""
    epoch, prev_reading, next_reading = map(F.col, ("epoch", "before", "after"))
    readings = select_location_series(
        silver,
        F.struct(F.col("last_updated_epoch").alias("epoch"), "temp_celsius").alias(
            "reading"
        ),
    )

    def get_adjacent_readings(window: WindowSpec) -> dict[str, Column]:
        window_specs = {"before": window, "after": window.orderBy(epoch.desc())}
        return {
            name: F.last("reading", ignorenulls=True).over(spec)
            for name, spec in window_specs.items()
        }

    interpolated = _interpolate_linear(
        epoch,
        prev_reading["epoch"],
        prev_reading["temp_celsius"],
        next_reading["epoch"],
        next_reading["temp_celsius"],
    )
    can_interpolate = next_reading["epoch"] - prev_reading["epoch"] <= max_gap_seconds
    observed_temp = F.when(
        prev_reading["epoch"] == epoch, prev_reading["temp_celsius"]
    ).when(can_interpolate, interpolated)
    combined = df.unionByName(readings, allowMissingColumns=True)
    return (
        with_window(
            combined,
            BY_LOCATION,
            "epoch",
            get_adjacent_readings,
            behind=max_gap_seconds,
            ahead=max_gap_seconds,
        )
        .filter(F.isnull("reading"))
        .select(*df.columns, observed_temp.alias("observed_temp"))
    )


def time_weighted_daily(
    silver: DataFrame, max_valid_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute mean temperature and solar energy per UTC day, weighting each reading by how long it was valid."""
    epoch, valid_until, day_start, duration_seconds = map(
        F.col, ("epoch", "until", "midnight", "seconds")
    )

    def get_valid_until(window: WindowSpec) -> dict[str, Column]:
        return {"until": F.least(F.lead(epoch).over(window), epoch + max_valid_seconds)}

    readings = select_location_series(
        silver, "temp_celsius", "solar_shortwave_radiation"
    )
    return (
        with_window(
            readings, BY_LOCATION, "epoch", get_valid_until, ahead=max_valid_seconds
        )
        .withColumn(
            "midnight",
            F.explode(
                F.sequence(
                    epoch_to_period(epoch, SECONDS_PER_DAY) * SECONDS_PER_DAY,
                    valid_until - 1,
                    F.lit(SECONDS_PER_DAY),
                )
            ),
        )
        .withColumn(
            "seconds",
            F.least(valid_until, day_start + SECONDS_PER_DAY)
            - F.greatest(epoch, day_start),
        )
        .groupBy("location_key", epoch_to_utc_date(day_start).alias("utc_date"))
        .agg(
            F.sum(duration_seconds).alias("covered_seconds"),
            (
                F.sum(F.col("temp_celsius") * duration_seconds)
                / F.sum(duration_seconds)
            ).alias("mean_temp_celsius"),
            (
                F.sum(F.col("solar_shortwave_radiation") * duration_seconds)
                / SECONDS_PER_HOUR
            ).alias("solar_wh_m2"),
        )
    )


def fill_gaps_from_history(silver: DataFrame, reports: DataFrame) -> DataFrame:
    """Build a daily series per location from readings, falling back to the latest history report."""
    measures = {
        "min_temp_celsius": min_of("temp_celsius"),
        "max_temp_celsius": max_of("temp_celsius"),
        "total_precipitation_mm": total("precipitation_mm"),
    }
    observed_days = aggregate_by_location_day(silver, **measures).withColumn(
        "observed", F.lit(True)
    )
    history_days = explode_report_days(reports, HISTORY).select(
        *LOCATION_DAY_KEY,
        "ingestion_timestamp",
        F.lit(False).alias("observed"),
        F.col("day.mintemp_c").alias("min_temp_celsius"),
        F.col("day.maxtemp_c").alias("max_temp_celsius"),
        F.col("day.totalprecip_mm").alias("total_precipitation_mm"),
    )
    candidates = observed_days.unionByName(history_days, allowMissingColumns=True)
    deduplicated = get_latest_per_key(
        candidates, LOCATION_DAY_KEY, ["observed", "ingestion_timestamp", *measures]
    )
    source = F.when(F.col("observed"), "observed").otherwise("history")
    return deduplicated.select(*LOCATION_DAY_KEY, source.alias("source"), *measures)
