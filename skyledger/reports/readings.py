"""The views of silver readings and day reports that the analyses share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    parse_date,
    matches_datetime_format,
    timestamp_to_utc_date,
)
from skyledger.operators.summary import Measure, summarise
from skyledger.weather import LOCATION_DAY_KEY, location_key

BY_LOCATION = ("location_key",)


def select_location_series(silver: DataFrame, *columns: Column | str) -> DataFrame:
    """Each reading's ``location_key`` and ``epoch``, with the given columns."""
    return silver.select(
        location_key(), F.col("last_updated_epoch").alias("epoch"), *columns
    )


def select_dated_readings(silver: DataFrame) -> DataFrame:
    """The readings whose local time is readable, with ``location_key`` and ``observation_date``."""
    written = F.col("last_updated")
    day = written.try_cast("date")
    readable = silver.filter(matches_datetime_format(written) & day.isNotNull())
    return readable.select("*", location_key(), day.alias("observation_date"))


def aggregate_by_location_day(
    silver: DataFrame, *described: Column | str, **measures: Measure
) -> DataFrame:
    """Measures per location and local day. ``described`` are columns that a location's rows share."""
    return summarise(
        select_dated_readings(silver), [*LOCATION_DAY_KEY, *described], measures
    )


def _select_report_entries(
    reports: DataFrame, endpoint: str, entries: Column
) -> DataFrame:
    """The ``entries`` of one endpoint's reports on fully named places."""
    return (
        reports.filter(F.col("endpoint") == endpoint)
        .select(
            "location.name",
            "location.region",
            "location.country",
            "ingestion_timestamp",
            entries,
        )
        .dropna(subset=["name", "region", "country"])
        .select("*", location_key())
    )


def explode_report_days(reports: DataFrame, endpoint: str) -> DataFrame:
    """One row per day in the forecast or history reports.

    ``day`` holds the day's figures, and ``lead_days`` says how far ahead of its report it lay.
    """
    # Zipping two members of the entries keeps the long hourly lists from being read.
    entries = F.inline(
        F.arrays_zip("forecast.forecastday.date", "forecast.forecastday.day")
    ).alias("date", "day")
    return (
        _select_report_entries(reports, endpoint, entries)
        .withColumn("observation_date", parse_date(F.col("date")))
        .dropna(subset=["observation_date", "day"])
        .withColumn(
            "lead_days",
            F.datediff(
                "observation_date", timestamp_to_utc_date("ingestion_timestamp")
            ).cast("bigint"),
        )
    )


def explode_report_hours(reports: DataFrame, endpoint: str) -> DataFrame:
    """One row per hour in the forecast or history reports, with its ``time_epoch``, ``temp_c`` and ``precip_mm``."""
    days = _select_report_entries(
        reports, endpoint, F.explode("forecast.forecastday.hour").alias("hours")
    )
    return days.select(
        "location_key", "country", "ingestion_timestamp", F.inline("hours")
    )
