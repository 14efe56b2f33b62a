"""Strict parsers for the service's date and time strings, and UTC arithmetic on Unix epochs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The service formats dates as yyyy-MM-dd and local times as yyyy-MM-dd H:mm.
_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_DATETIME_PATTERN = _DATE_PREFIX_PATTERN + r" (?:[01]?\d|2[0-3]):[0-5]\d\z"

# First and last second of the years 1 to 9999.
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null for any other format or an invalid date."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def matches_datetime_format(text: Column) -> Column:
    """Check whether a string matches ``yyyy-MM-dd H:mm``, without validating the calendar date."""
    return text.rlike(_DATETIME_PATTERN)


def parse_local_date(text: Column) -> Column:
    """Parse the date from a ``yyyy-MM-dd H:mm`` string, returning null for invalid input."""
    return F.when(matches_datetime_format(text), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd H:mm`` string as TIMESTAMP_NTZ, returning null for invalid input."""
    return F.when(matches_datetime_format(text), text.try_cast("timestamp_ntz"))


def is_valid_epoch(epoch: Column) -> Column:
    """Check whether an epoch falls in the years 1 to 9999, where date arithmetic cannot overflow."""
    return epoch.between(*_VALID_EPOCH_RANGE)


def epoch_to_period(epoch: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the epoch, counting from 1970."""
    return F.floor(epoch / period_seconds)


def epoch_to_utc_date(epoch: Column) -> Column:
    """Convert an epoch to a UTC date, returning null outside the years 1 to 9999."""
    return F.when(
        is_valid_epoch(epoch),
        F.date_from_unix_date(epoch_to_period(epoch, SECONDS_PER_DAY).cast("int")),
    )


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_to_utc_date(F.unix_seconds(timestamp))
