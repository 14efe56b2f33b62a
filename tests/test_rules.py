"""Tests for observation flattening and validation rules."""

import pytest

from skyledger import weather
from skyledger.operators.rules import filter_valid_rows, one_of, filter_invalid_rows
from skyledger.plans.silver import flatten_observations
from tests.builders import (
    at,
    make_bronze_df,
    make_df_from_dicts,
    make_reading,
    make_silver_df,
    make_df,
)
from tests.compare import assert_df_equal, values

UNVALIDATED_COLUMNS = {"feels_like_celsius", "localtime", "localtime_epoch"}
BOUNDS = {
    "humidity": (0, 100),
    "cloud": (0, 100),
    "chances_of_rain": (0, 100),
    "chances_of_snow": (0, 100),
    "will_it_rain": (0, 1),
    "will_it_snow": (0, 1),
    "wind_degree": (0, 360),
    "latitude": (-90, 90),
    "longitude": (-180, 180),
}


def test_flattening_preserves_all_columns_and_types(spark):
    rows = [
        make_reading("Alba", temp_celsius=15.5, humidity=80),
        make_reading("Brig", temp_celsius=20.0, humidity=65),
    ]
    assert_df_equal(
        flatten_observations(make_bronze_df(spark, *rows)), make_silver_df(spark, *rows)
    )


def test_null_structs_and_missing_fields_flatten_to_typed_nulls(spark):
    lineage = {"ingestion_timestamp": at(0), "batch_id": "b", "source_system": "s"}
    bronze_df = make_df_from_dicts(spark, [lineage], weather.BRONZE_SCHEMA).drop(
        "location"
    )
    assert_df_equal(flatten_observations(bronze_df), make_silver_df(spark, lineage))


def test_null_value_fails_only_the_rule_for_its_column(spark):
    df = make_silver_df(
        spark, *(make_reading() | {column: None} for column in weather.SILVER_COLUMNS)
    )
    assert len(weather.RULES) == 34
    assert values(filter_invalid_rows(df, weather.RULES), "failed_rules") == sorted(
        set(weather.SILVER_COLUMNS) - UNVALIDATED_COLUMNS
    )
    assert filter_valid_rows(df, weather.RULES).count() == len(UNVALIDATED_COLUMNS)


def test_bounds_are_inclusive(spark):
    valid_rows = [
        make_reading(**{column: bound})
        for column, bounds in BOUNDS.items()
        for bound in bounds
    ]
    invalid_rows = [
        make_reading(**{column: v})
        for column, (low, high) in BOUNDS.items()
        for v in (low - 1, high + 1)
    ]
    df = make_silver_df(spark, *valid_rows, *invalid_rows)
    assert_df_equal(
        filter_valid_rows(df, weather.RULES), make_silver_df(spark, *valid_rows)
    )
    assert values(filter_invalid_rows(df, weather.RULES), "failed_rules") == sorted(
        [*BOUNDS, *BOUNDS]
    )


def test_valid_edge_cases_pass_and_failed_rules_are_listed_in_order(spark):
    valid_row = make_reading(
        name="", region="", temp_celsius=-99.0, visibility=0.0, last_updated="junk"
    )
    invalid_row = make_reading(visibility=-0.1, pressure=0.0, cloud=101)
    df = make_silver_df(spark, valid_row, invalid_row, invalid_row)
    assert values(filter_valid_rows(df, weather.RULES), "temp_celsius") == [-99.0]
    assert (
        values(filter_invalid_rows(df, weather.RULES), "failed_rules")
        == ["cloud,pressure,visibility"] * 2
    )


def test_validation_supports_custom_rules_on_any_schema(spark):
    df = make_df(
        spark,
        "town string, warmth double",
        ("Alba", 15.5),
        ("Brig", -99.0),
        ("O'Cove", 3.0),
        (None, None),
    )
    rules = {
        "plausible": "warmth > -80",
        "watched": one_of("town", "Alba", "Brig", "O'Cove"),
    }
    assert values(filter_valid_rows(df, rules), "town") == ["Alba", "O'Cove"]
    assert values(filter_invalid_rows(df, rules), "town", "failed_rules") == [
        (None, "plausible,watched"),
        ("Brig", "plausible"),
    ]
    assert (filter_valid_rows(df, {}).count(), filter_invalid_rows(df, {}).count()) == (
        4,
        0,
    )
    with pytest.raises(ValueError, match="comma"):
        filter_invalid_rows(df, {"a,b": "true"})
