"""Tests for sketches and sampling, validated against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from skyledger.definitions import load_sql_definition
from skyledger.reports import queries
from skyledger.reports.loads import quarantine_review_sample
from skyledger.reports.profiles import (
    daily_sketches,
    distinct_readings,
    most_polled,
    weather_quantiles,
)
from tests.builders import make_bronze_df, make_reading, make_silver_df
from tests.compare import assert_df_equal, collect_dicts, run_sql, values


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark):
    rng = random.Random(9)
    temps = {
        "Big": sorted(rng.expovariate(0.1) for _ in range(20_000)),
        "Small": [-99.0, 3.0, 3.0],
        "": [1.5],
    }
    rows = [
        make_reading(country=c, temp_celsius=t, gust_speed=None)
        for c in temps
        for t in (*temps[c], None)
    ]
    rng.shuffle(rows)
    results = collect_dicts(
        weather_quantiles(make_bronze_df(spark, *rows, make_reading(country=None)))
    )
    assert Counter(row["measure"] for row in results) == {"temp_c": 3, "precip_mm": 3}
    for row in (row for row in results if row["measure"] == "temp_c"):
        sorted_temps = temps[row["country"]]
        assert row["value_count"] == len(sorted_temps)
        for name, quantile in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            ranks = range(
                bisect_left(sorted_temps, row[name]) + 1,
                bisect_right(sorted_temps, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(sorted_temps))
                <= 0.002 * len(sorted_temps) + 1
                for rank in ranks
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = load_sql_definition("exact_distinct_readings")
    expected = [tuple(row.values()) for row in run_sql(data_dir, exact_sql).to_pylist()]
    for actual_row, expected_row in zip(
        values(queries.approx_distinct_readings(spark, data_dir), "*"),
        expected,
        strict=True,
    ):
        assert actual_row[:2] == expected_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual_row[2:], expected_row[2:])
        )


def test_weekly_count_deduplicates_readings_over_seven_day_window(spark):
    rows = [
        make_reading(batch=0),
        make_reading(batch=0),
        make_reading(batch=6),
        make_reading("ALBA", batch=6),
        make_reading("Brig", batch=13),
    ]
    sketches_df = daily_sketches(
        make_bronze_df(spark, *rows, make_reading(None, batch=3))
    )
    actual = values(
        distinct_readings(sketches_df),
        "day(ingestion_date)",
        "row_count",
        "cities",
        "week_readings",
    )
    assert actual == [(1, 2, 1, 1), (7, 2, 2, 2), (14, 1, 1, 1)]


def test_finds_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """
        CASE WHEN id < 1000 THEN 'early' WHEN id < 1499 THEN 'rare' WHEN id >= 100000 THEN NULL
             WHEN id >= 70000 THEN 'hot' ELSE string(id) END"""
    bronze_df = (
        make_bronze_df(spark, make_reading())
        .drop("location")
        .selectExpr("*", "explode(sequence(0, 109999)) AS id")
    )
    early, hot = values(
        most_polled(
            bronze_df.selectExpr("*", f"struct({name_expr} AS name) AS location")
        ),
        "*",
    )
    assert (early[0], hot[0], hot[2]) == ("early", "hot", 100_000)
    assert abs(early[1] - 1000) <= 500
    assert abs(hot[1] - 30_000) <= 500


def test_sample_is_full_size_and_deterministic_regardless_of_order_and_duplicates(
    spark,
):
    rows = [make_reading(hours=n, cloud=-1) for n in range(400)] + [
        make_reading(cloud=None, pressure=0.0),
        make_reading(),
    ]
    sample_df = quarantine_review_sample(make_silver_df(spark, *rows))
    assert values(sample_df, "rule_name", "population", "sample_no") == [
        *(("cloud", 401, sample_no) for sample_no in range(1, 21)),
        ("pressure", 1, 1),
    ]
    sampled_days = set(
        values(sample_df.filter("rule_name = 'cloud'"), "left(last_updated, 10)")
    )
    assert len(sampled_days) > 5
    assert_df_equal(
        quarantine_review_sample(make_silver_df(spark, *rows[::-1], *rows[:50])),
        sample_df,
    )
