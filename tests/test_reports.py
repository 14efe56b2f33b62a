"""Tests for report edge cases that generated data rarely covers."""

from datetime import date, timedelta

from skyledger import weather
from skyledger.plans.gold import build_condition_dimension
from skyledger.plans.maintenance import find_compaction_candidates, find_expired_files
from skyledger.plans.polling import deduplicate_watch_list
from skyledger.reports import (
    dashboards,
    feeds,
    operations,
    places,
    profiles,
    series,
    service,
)
from tests.builders import (
    HOUR,
    START_EPOCH,
    at,
    make_bronze_df,
    make_reading,
    make_silver_df,
    make_df,
)
from tests.compare import values

SECOND = 1 / HOUR


def _make_series_df(spark, column: str, values_by_hour: dict):
    return make_silver_df(
        spark,
        *(
            make_reading(hours=hours, **{column: value})
            for hours, value in values_by_hour.items()
        ),
    )


def _hours_since_start_sql(epoch_col: str) -> str:
    return f"({epoch_col} - {START_EPOCH}) / {HOUR}"


def test_condition_dimension_keeps_latest_text_and_breaks_ties_by_byte_order(spark):
    rows = [
        make_reading("A", 0, condition="Aa"),
        make_reading("B", 1, condition="fog"),
        make_reading("C", 1, condition="Mist "),
    ]
    assert values(
        build_condition_dimension(make_silver_df(spark, *rows)), "condition_text"
    ) == ["Mist "]


def test_detects_closed_and_ongoing_gaps_longer_than_one_day(spark):
    rows = [make_reading(hours=hours) for hours in (0, 24, 48 + SECOND, 100)] + [
        make_reading("Brig", 75),
        make_reading("Cove", 76),
    ]
    assert values(
        feeds.observation_gaps(make_silver_df(spark, *rows)),
        "city",
        "gap_seconds",
        "ongoing",
    ) == [
        ("Alba", 24 * HOUR + 1, False),
        ("Alba", 52 * HOUR - 1, False),
        ("Brig", 25 * HOUR, True),
    ]


def test_change_of_exactly_fifteen_degrees_is_not_a_spike(spark):
    temps = {
        0: 1.1,
        1: 16.1,
        2: 1.1,
        167: 1.1,
        168: 16.2,
        192: 1.1,
        217: 40.0,
        218: 1.1,
    }
    assert values(
        feeds.temperature_spikes(_make_series_df(spark, "temp_celsius", temps)),
        "temp_celsius",
    ) == [16.2]


def test_stuck_sensor_run_spans_gaps_and_signed_zeros(spark):
    temps = {
        0: 0.0,
        1: -0.0,
        500: 0.0,
        900: 0.0,
        901: 5.0,
        902: 5.0,
        903: 5.0,
        904: 5.0,
    }
    assert values(
        feeds.stuck_sensor_runs(_make_series_df(spark, "temp_celsius", temps)),
        _hours_since_start_sql("to_epoch"),
    ) == [900]


def test_local_time_audit_requires_exact_timezone_id_and_handles_dst(spark):
    rows = [
        make_reading(
            "summer",
            30 * SECOND,
            timezone_id="Europe/Lisbon",
            last_updated="2024-04-01 1:00",
        ),
        make_reading("shifted", timezone_id="America/Lima"),
        make_reading("offset", timezone_id="+00:00"),
        make_reading("lower", timezone_id="utc"),
        make_reading("junk", timezone_id="", last_updated="2024-02-30 1:00"),
    ]
    audit_df = feeds.local_time_audit(make_silver_df(spark, *rows))
    assert values(audit_df, "name", "problem", "difference_minutes", "wrong_day") == [
        ("junk", "unreadable_time", None, None),
        ("lower", "unknown_zone", None, None),
        ("offset", "unknown_zone", None, None),
        ("shifted", "mismatch", 300, True),
    ]


def test_resampling_interpolates_gaps_up_to_thirteen_hours(spark):
    hourly_df = series.hourly_resample(
        _make_series_df(
            spark, "temp_celsius", {-0.5: 9.0, 0: 0.0, 13: 26.0, 26 + SECOND: 0.0}
        )
    )
    assert values(hourly_df, _hours_since_start_sql("hour_epoch"), "temp_celsius") == [
        (h, 2 * h if h <= 13 else None) for h in range(27)
    ]


def test_time_weighted_mean_caps_intervals_at_six_hours_and_splits_at_midnight(spark):
    daily_df = series.time_weighted_daily(
        _make_series_df(spark, "temp_celsius", {20: 10.0, 23: 30.0})
    )
    assert values(
        daily_df, "day(utc_date)", "covered_seconds / 3600", "mean_temp_celsius"
    ) == [(1, 4, 15.0), (2, 5, 30.0)]


def test_rain_calibration_requires_next_reading_within_six_hours(spark):
    calibration_df = service.rain_chance_calibration(
        _make_series_df(spark, "precipitation_mm", {0: 1, 1: 0, 7: 1, 14: 1})
    )
    assert values(calibration_df, "cases", "wet_cases") == [(2, 1)]


def test_day_without_readings_ends_extreme_weather_spell(spark):
    spells_df = dashboards.extreme_weather_spells(
        _make_series_df(spark, "temp_celsius", {0: -1, 24: -3, 72: -2, 96: 0, 97: 30})
    )
    assert values(spells_df, "kind", "days", "peak_value") == [
        ("frost", 1, -2.0),
        ("frost", 2, -3.0),
        ("heat", 1, 30.0),
    ]


def test_wind_direction_is_binned_to_nearest_sector(spark):
    wind_rose_df = dashboards.wind_rose(
        _make_series_df(
            spark, "wind_degree", dict(enumerate([0, 22, 23, 337, 338, 360]))
        )
    )
    assert values(wind_rose_df, "sector", "readings") == [
        ("N", 4),
        ("NE", 1),
        ("NW", 1),
    ]


def test_location_history_creates_new_version_when_attributes_revert(spark):
    history_df = places.location_history(
        _make_series_df(spark, "region", {0: "a", 400: "a", 401: "", 900: "a"})
    )
    assert values(
        history_df,
        "version",
        "region",
        _hours_since_start_sql("valid_to_epoch"),
        "is_current",
        "readings",
    ) == [
        (1, "a", 401, False, 2),
        (2, "", 900, False, 1),
        (3, "a", None, True, 1),
    ]


def test_column_profile_normalizes_signed_zeros_and_distinguishes_large_integers(spark):
    zeros = enumerate([0.0, -0.0])
    rows = [
        make_reading(temp_celsius=zero, localtime_epoch=2**60 + n, dew_point=None)
        for n, zero in zeros
    ]
    profile_df = profiles.column_profile(make_bronze_df(spark, *rows))
    actual = {
        name: counts
        for name, *counts in values(
            profile_df, "column_name", "null_count", "distinct_count"
        )
    }
    assert (actual["temp_celsius"], actual["localtime_epoch"], actual["dew_point"]) == (
        [0, 1],
        [0, 2],
        [2, 0],
    )


def test_watch_list_is_deduplicated_by_normalized_text(spark):
    day = date(2024, 4, 1)
    entries = [
        (3, " ALBA", day),
        (2, "alba ", None),
        (5, "Brig", day + timedelta(1)),
        (6, "brig", day),
        (7, " ", day),
    ]
    deduplicated_df = deduplicate_watch_list(
        make_df(spark, weather.WATCH_LIST_SCHEMA, *entries)
    )
    assert values(deduplicated_df, "*") == [("alba", 2, None), ("brig", 5, day)]


def _make_file_manifest_df(spark, *files):
    rows = [
        (path, table, None, size, at(added), removed and at(removed))
        for path, table, size, added, removed in files
    ]
    return make_df(spark, weather.FILE_MANIFEST_SCHEMA, *rows)


def test_only_unreferenced_files_past_168_hour_retention_expire(spark):
    fact_table = "fact_weather_observations"
    files = [
        ("old", fact_table, 1, 0, 1),
        ("edge", fact_table, 1, 0, 2),
        ("twice", fact_table, 1, 0, 1),
        ("twice", fact_table, 1, 2, 3),
    ]
    files += [
        ("shared", fact_table, 1, 0, 1),
        ("shared", "other", 1, 0, None),
        ("foreign", "other", 1, 0, 1),
    ]
    assert values(
        find_expired_files(_make_file_manifest_df(spark, *files), at(170)), "path"
    ) == ["old"]


def test_partition_is_compacted_only_if_file_count_decreases(spark):
    files = [
        (path, "fact_weather_observations", size, 0, None)
        for path, size in zip("aabc", (10, 50, 50, 100))
    ]
    files += [(path, "slv_weather_observations", 51, 0, None) for path in "de"]
    candidates_df = find_compaction_candidates(
        _make_file_manifest_df(spark, *files), target_bytes=100
    )
    assert values(
        candidates_df, "live_files", "small_files", "small_bytes", "target_files"
    ) == [(3, 2, 100, 1)]


def test_storage_report_deduplicates_manifest_rows(spark):
    manifest_df = _make_file_manifest_df(
        spark, ("a", "t", 5, 0, 50), ("a", "t", 5, 0, 50), ("b", "t", 7, 1, None)
    )
    actual = values(
        operations.storage_by_day(manifest_df), "day(day)", "live_files", "live_bytes"
    )
    assert actual == [(1, 2, 12), (3, 1, 7)]
