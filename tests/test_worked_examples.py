"""Report tests with hand-computed expected results, covering ties, nulls and boundary conditions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger import weather
from skyledger.plans.audit import QUARANTINE_CHECK, UNIQUENESS_CHECK
from skyledger.plans.gold import to_facts
from skyledger.reports import (
    dashboards,
    feeds,
    integrity,
    loads,
    operations,
    series,
    service,
)
from tests.builders import (
    DAY,
    HOUR,
    START_EPOCH,
    at,
    make_bronze_df,
    make_daily_report,
    key_of,
    make_reading,
    make_daily_reports_df,
    make_silver_df,
    make_df,
)
from tests.compare import values

SECOND = 1 / HOUR
APRIL_1 = date(2024, 4, 1)


def _make_facts_df(spark, *rows):
    return to_facts(make_silver_df(spark, *rows))


def _make_day_entry(date_str: str, **metrics) -> dict:
    return {"date": date_str, "day": metrics or None}


def test_duplicate_fact_keys_distinguishes_exact_duplicates_from_versions(spark):
    duplicate = make_reading(feels_like_celsius=None)
    facts_df = _make_facts_df(
        spark,
        duplicate,
        duplicate,
        make_reading(hours=1),
        make_reading(hours=1),
        make_reading(hours=1, batch=3),
        make_reading(hours=2),
    )
    assert values(integrity.duplicate_fact_keys(facts_df), "*") == [
        (key_of(), START_EPOCH, 2, 1, at(24), at(24)),
        (key_of(), START_EPOCH + HOUR, 3, 2, at(24), at(72)),
    ]


def test_orphan_facts_are_reported_for_each_missing_dimension(spark):
    orphan = make_reading("alba", 2, condition_code=77)
    facts_df = _make_facts_df(
        spark, make_reading(), orphan, orphan, make_reading("alba", 5)
    )
    assert values(
        integrity.orphan_facts(facts_df, make_silver_df(spark, make_reading())), "*"
    ) == [
        (
            "dim_location",
            key_of("alba"),
            3,
            START_EPOCH + 2 * HOUR,
            START_EPOCH + 5 * HOUR,
        ),
        (
            "dim_weather_condition",
            "77",
            2,
            START_EPOCH + 2 * HOUR,
            START_EPOCH + 2 * HOUR,
        ),
    ]


def test_fact_is_stale_only_if_all_versions_are_older_than_silver(spark):
    silver_df = make_silver_df(
        spark,
        *(make_reading(hours=hours, batch=2) for hours in range(3)),
        make_reading(hours=9),
    )
    facts_df = _make_facts_df(
        spark,
        make_reading(),
        make_reading(batch=2),
        make_reading(hours=1),
        make_reading(hours=9, batch=3),
    )
    assert values(integrity.gold_backlog(silver_df, facts_df), "*") == [("b2", 3, 1, 1)]


def test_reconciliation_covers_all_bronze_rows_and_breaks_ties_by_highest_batch_id(
    spark,
):
    tied_reading = make_reading(batch=2, ingestion_timestamp=at(24))
    bronze_df = make_bronze_df(
        spark,
        make_reading(),
        tied_reading,
        tied_reading,
        make_reading("Brig"),
        make_reading("Brig", batch=3, cloud=101),
    )
    assert values(
        loads.batch_reconciliation(bronze_df, make_silver_df(spark, make_reading())),
        "*",
    ) == [
        ("b1", 2, 0, 1, 0, 1),
        ("b2", 2, 0, 1, 1, 0),
        ("b3", 1, 1, 0, 0, 0),
    ]


def test_row_is_counted_for_every_failed_rule(spark):
    rows = [
        make_reading(cloud=100),
        make_reading(cloud=101),
        make_reading(cloud=101),
        make_reading(cloud=None, pressure=0.0),
    ]
    assert values(
        loads.rule_failure_counts(make_bronze_df(spark, *rows, make_reading(batch=2))),
        "*",
    ) == [
        (date(2024, 4, 2), "cloud", 1, 2, 2, 0.75),
        (date(2024, 4, 2), "pressure", 0, 1, 0, 0.25),
    ]


def test_name_collisions_require_valid_rows_with_same_epoch(spark):
    alba_rows = [
        make_reading(),
        make_reading(),
        make_reading(region=""),
        make_reading(country="Elsewhere"),
        make_reading(hours=1, region="Far"),
    ]
    brig_rows = [
        make_reading("Brig"),
        make_reading("Brig", region="South", cloud=-1),
        make_reading("Brig", 1, region="South"),
    ]
    assert values(
        loads.name_collision_audit(make_bronze_df(spark, *alba_rows, *brig_rows)), "*"
    ) == [("Alba", 4, 2, 1, 2)]


def test_reverted_reading_is_reported_as_revised(spark):
    versions = [
        make_reading(),
        make_reading(),
        make_reading(batch=2, precipitation_mm=0.5),
        make_reading(batch=3),
    ]
    unrevised_rows = [
        make_reading(hours=1),
        make_reading(hours=1, batch=2, cloud=9),
        make_reading(hours=1, batch=3, temp_celsius=None),
    ]
    revised_df = loads.revised_readings(
        make_bronze_df(spark, *versions, *unrevised_rows)
    )
    assert values(revised_df, "*") == [
        (key_of(), START_EPOCH, 4, 2, 10.0, 10.0, 0.0, 0.0, at(24), at(72))
    ]


def test_reading_is_late_when_ingestion_lag_exceeds_one_day(spark):
    rows = [
        make_reading(),
        make_reading(batch=4),
        make_reading("Brig", ingestion_timestamp=at(24 + SECOND), cloud=None),
    ]
    rows += [
        make_reading("Cove", 2, batch=0),
        make_reading("Dale", 12),
        make_reading(None),
    ]
    lag_stats = values(loads.late_arrivals(make_bronze_df(spark, *rows)), "*")
    assert lag_stats == [("Erewhon", APRIL_1, 4, 1, 1, 18.0 * HOUR, DAY + 1)]


def test_api_reliability_counts_each_attempt_once_in_its_hourly_bucket(spark):
    requests_df = make_df(
        spark, "request_id bigint, endpoint string", (1, "current.json")
    )
    attempts = [
        (1, 200, 10),
        (1, 200, 10),
        (2, 429, 20),
        (3, 501, 30),
        (4, None, 40),
        (5, 504, 50),
        (6, 200, 60),
    ]
    responses = [(1, *attempt, at(1 - SECOND), None) for attempt in attempts]
    responses += [(1, 7, 200, 5, at(1), ""), (2, 1, 200, 1, at(0), "")]
    assert values(
        service.api_reliability(
            requests_df, make_df(spark, weather.RESPONSE_SCHEMA, *responses)
        ),
        "*",
    ) == [
        ("current.json", at(0), 6, 2, 1, 1, 1, 1, 30, 60),
        ("current.json", at(1), 1, 1, 0, 0, 0, 0, 5, 5),
    ]


def test_only_duplicate_requests_within_same_batch_are_redundant(spark):
    requests = [
        ("Alba", "b1", None),
        (" ALBA", "b1", None),
        ("Alba", "b2", None),
        ("Brig", "b1", 1),
        ("Brig", "b1", 3),
    ]
    rows = [
        (n, 1, batch, "forecast.json", q, None, days, at(0))
        for n, (q, batch, days) in enumerate(requests)
    ]
    duplicates_df = service.repeated_requests(
        make_df(spark, weather.REQUEST_SCHEMA, *rows)
    )
    assert values(duplicates_df, "*") == [("forecast.json", "alba", 3, 1)]


def test_history_request_plan_backfills_only_missing_watch_list_dates(spark):
    entries = [
        (5, "Alba", date(2024, 4, 9)),
        (7, " ALBA", None),
        (8, "1.0,1.0", date(2024, 4, 4)),
        (9, " ", None),
    ]
    silver_df = make_silver_df(
        spark, make_reading(), make_reading(hours=72, last_updated="junk")
    )
    history = make_daily_report("history", 0, _make_day_entry("2024-04-02"))
    forecast = make_daily_report("forecast", 0, _make_day_entry("2024-04-03"))
    reports_df = make_daily_reports_df(spark, history, forecast)
    watch_list_df = make_df(spark, weather.WATCH_LIST_SCHEMA, *entries)
    plan_df = service.history_request_plan(
        watch_list_df, silver_df, reports_df, APRIL_1, date(2024, 4, 4)
    )
    assert values(plan_df, "location_id", "q", "day(dt)") == [
        (5, "alba", 3),
        (5, "alba", 4),
        (8, "1.0,1.0", 4),
    ]


def test_history_fills_only_days_without_readings_using_a_single_entry(spark):
    older_report = make_daily_report(
        "history",
        50,
        _make_day_entry("2024-04-01", mintemp_c=1.0),
        _make_day_entry("2024-04-02", mintemp_c=9.0),
    )
    tied_entries = [
        _make_day_entry("2024-04-02", mintemp_c=2.0, maxtemp_c=3.0),
        _make_day_entry("2024-04-02", maxtemp_c=8.0, totalprecip_mm=4.0),
    ]
    newer_report = make_daily_report(
        "history",
        60,
        *tied_entries,
        _make_day_entry("2024-04-03"),
        _make_day_entry("2024-04-31", mintemp_c=0.0),
    )
    silver_df = make_silver_df(
        spark,
        make_reading(precipitation_mm=0.1),
        make_reading(hours=1, temp_celsius=12.0, precipitation_mm=0.2),
    )
    assert values(
        series.fill_gaps_from_history(
            silver_df, make_daily_reports_df(spark, older_report, newer_report)
        ),
        "*",
    ) == [
        (key_of(), APRIL_1, "observed", 10.0, 12.0, 0.3),
        (key_of(), date(2024, 4, 2), "history", 2.0, 3.0, None),
    ]


def test_condition_mix_uses_one_label_per_code_even_from_reading_with_unparseable_date(
    spark,
):
    rows = [
        make_reading(),
        make_reading(hours=1, condition="Sunny"),
        make_reading("Brig"),
        make_reading("Brig", 1, condition_code=2),
    ]
    mix_df = dashboards.condition_mix(
        make_silver_df(
            spark, *rows, make_reading(hours=9, condition="Clear", last_updated="")
        )
    )
    assert values(mix_df, "*") == [
        ("Erewhon", APRIL_1, 1, "Clear", 3, 2, 0.75),
        ("Erewhon", APRIL_1, 2, "Bright", 1, 1, 0.25),
    ]


def test_monthly_rollup_averages_readings_and_groups_empty_region_separately(spark):
    alba_rows = [
        make_reading(hours=hours, temp_celsius=1.0, precipitation_mm=0.1)
        for hours in (0, 1, 24)
    ]
    brig_rows = [
        make_reading("Brig", region="", temp_celsius=1.02, wind_speed=7.125),
        make_reading("Brig", 1, last_updated=""),
    ]
    assert values(
        dashboards.monthly_rollup(make_silver_df(spark, *alba_rows, *brig_rows)), "*"
    ) == [
        (APRIL_1, "all", None, None, 4, 2, 2, 1.01, 1.0, 1.02, 7.125),
        (APRIL_1, "country", "Erewhon", None, 4, 2, 2, 1.01, 1.0, 1.02, 7.125),
        (APRIL_1, "region", "Erewhon", "", 1, 1, 0, 1.02, 1.02, 1.02, 7.125),
        (APRIL_1, "region", "Erewhon", "North", 3, 1, 2, 1.0, 1.0, 1.0, 1.0),
    ]


def test_rolling_window_spans_seven_calendar_days_despite_gaps(spark):
    first_day_rows = [
        make_reading(temp_celsius=1.0, precipitation_mm=1.005, wind_speed=9.995),
        make_reading(hours=1, temp_celsius=2.0),
    ]
    silver_df = make_silver_df(
        spark,
        *first_day_rows,
        make_reading(hours=6 * 24),
        make_reading(hours=7 * 24, precipitation_mm=2.0),
    )
    assert values(
        dashboards.rolling_week_trends(silver_df).drop("location_key"), "*"
    ) == [
        (APRIL_1, 1, 1.5, 1.01, 10.0, 1.01),
        (date(2024, 4, 7), 2, 4.33, 1.01, 10.0, 1.01),
        (date(2024, 4, 8), 2, 10.0, 2.0, 1.0, 3.01),
    ]


def test_ranks_are_unique_and_wettest_excludes_dry_locations(spark):
    rain_rows = [
        make_reading(precipitation_mm=0.1),
        make_reading(hours=1, precipitation_mm=0.2),
    ]
    rain_rows += [make_reading("Brig", precipitation_mm=0.3)]
    ranking_df = dashboards.daily_extremes_ranking(
        make_silver_df(spark, *rain_rows, make_reading("Cove"), make_reading("Dale"))
    )
    for category, names, measure in (
        ("wettest", "Alba Brig", 0.3),
        ("coldest", "Alba Brig Cove Dale", 10.0),
    ):
        expected_keys = sorted(map(key_of, names.split()))[:3]
        actual = values(
            ranking_df.filter(F.col("category") == category),
            "rank_no",
            "location_key",
            "measure",
        )
        assert actual == [
            (rank, key, measure) for rank, key in enumerate(expected_keys, 1)
        ]


def test_anomaly_score_requires_seven_of_fourteen_baseline_days_and_nonzero_stddev(
    spark,
):
    temps_by_day = dict.fromkeys(range(7), 0.1) | {14: 7.1, 15: 1.1 + 7, 17: 0.0}
    silver_df = make_silver_df(
        spark,
        *(
            make_reading(hours=24 * day, temp_celsius=temp)
            for day, temp in temps_by_day.items()
        ),
    )
    zero_stddev_row, nonzero_stddev_row = values(
        dashboards.temperature_anomalies(silver_df).drop("location_key"), "*"
    )
    assert zero_stddev_row == (date(2024, 4, 15), 7.1, 7, pytest.approx(0.1), 0.0, None)
    assert nonzero_stddev_row == (
        date(2024, 4, 16),
        8.1,
        7,
        pytest.approx(1.1),
        pytest.approx(7**0.5),
        pytest.approx(7**0.5),
    )


def test_forecast_accuracy_uses_latest_per_lead_time_and_breaks_ties_by_highest_temp(
    spark,
):
    def make_forecast(hours, temp, name="Alba"):
        return make_daily_report(
            "forecast", hours, _make_day_entry("2024-04-01", avgtemp_c=temp), name=name
        )

    reports = [
        make_forecast(0, 99.0),
        make_forecast(5, 11.0),
        make_forecast(5, 17.0),
        make_forecast(6, None),
        make_forecast(24, 8.0),
    ]
    reports += [
        make_forecast(0, 9.0, "Brig"),
        make_forecast(0, 9.0, "Cove"),
        make_forecast(0, 9.0, None),
    ]
    errors_df = service.forecast_accuracy(
        make_daily_reports_df(spark, *reports),
        make_silver_df(spark, make_reading(), make_reading("Brig")),
    )
    assert values(errors_df, "*") == [
        ("Erewhon", -1, 1, -2.0, 2.0, 2.0),
        ("Erewhon", 0, 2, 3.0, 4.0, 5.0),
    ]


def test_hourly_forecast_accuracy_uses_exact_timestamps_for_utc_plus_0545(spark):
    # Local hours fall at :15 UTC. Only the second and third forecasts have readings close enough to interpolate.
    temps_by_hour = {-0.75: 0.0, 0.25: 18.0, 1.25: 14.0, 2.25: 0.0, 15.25: 0.0}
    hourly_entries = [
        {"time_epoch": START_EPOCH + int(hour * HOUR), "temp_c": temp}
        for hour, temp in temps_by_hour.items()
    ]
    silver_df = make_silver_df(
        spark,
        make_reading(),
        make_reading(hours=1.25, temp_celsius=15.0),
        make_reading(hours=14.25 + SECOND),
    )
    errors_df = service.hourly_forecast_accuracy(
        make_daily_reports_df(
            spark, make_daily_report("forecast", -6, {"hour": hourly_entries})
        ),
        silver_df,
    )
    assert values(errors_df, "*") == [("Erewhon", 6, 2, 3.0, 4.0, 5.0)]


def test_air_quality_uses_latest_non_null_pm2_5_per_reading(spark):
    rows = [
        make_reading(cloud=50),
        make_reading(batch=2, cloud=10),
        make_reading(batch=3, cloud=0),
        make_reading(hours=1, cloud=15),
    ]
    air_quality_col = F.struct(
        F.nullif(F.col("current.cloud") / 100, F.lit(0.0)).alias("pm2_5")
    )
    bronze_df = make_bronze_df(spark, *rows, make_reading(hours=2, cloud=900))
    daily_df = dashboards.air_quality_daily(
        bronze_df.withColumn(
            "current", F.col("current").withField("air_quality", air_quality_col)
        )
    )
    assert values(daily_df, "*") == [(key_of(), APRIL_1, "Alba", 2, 0.13, 0.15)]


def test_watch_list_matches_coordinates_numerically_and_names_by_normalized_text(spark):
    queries = [" ALBA", "-1.50, 20", "1,1", "20,-1.5", "Brig", "Dale"]
    watch_list_df = make_df(
        spark,
        weather.WATCH_LIST_SCHEMA,
        *((location_id, q, None) for location_id, q in enumerate(queries)),
    )
    rows = [
        make_reading(),
        make_reading("Brig", -SECOND, latitude=-1.5, longitude=20.0),
        make_reading("Cove", 24),
    ]
    assert values(
        feeds.watch_list_coverage(watch_list_df, make_silver_df(spark, *rows)).drop(
            "q"
        ),
        "*",
    ) == [
        (0, 1, START_EPOCH, "reporting"),
        (1, 1, START_EPOCH - 1, "silent"),
        (2, 2, START_EPOCH + DAY, "reporting"),
        (3, 0, None, "never_seen"),
        (4, 1, START_EPOCH - 1, "silent"),
        (5, 0, None, "never_seen"),
    ]


def test_audited_batch_requires_successful_run_and_both_checks(spark):
    runs = [
        ("b2", "FAILED"),
        ("b3", "SUCCESS"),
        ("b4", "FAILED"),
        ("b4", "SUCCESS"),
        ("b9", "FAILED"),
    ]
    checks = [("b3", QUARANTINE_CHECK)] * 2 + [
        ("b4", QUARANTINE_CHECK),
        ("b4", UNIQUENESS_CHECK),
    ]
    unaudited_df = operations.unaudited_batches(
        make_df(spark, "batch_id string, status string", *runs),
        make_df(spark, "batch_id string, check_name string", *checks),
        make_silver_df(
            spark, *(make_reading(batch=batch) for batch in (1, 1, 2, 3, 4))
        ),
    )
    assert values(unaudited_df, "*") == [
        ("b1", "never_logged", 2, 0),
        ("b2", "never_succeeded", 1, 1),
        ("b3", "check_missing", 1, 1),
    ]


def test_storage_by_day_does_not_double_count_files_registered_twice(spark):
    manifest_entries = [
        ("a", 5, 0, None),
        ("a", 7, 30, 50),
        ("b", 100, 0, 25),
        ("b", 100, 20, 49),
        ("b", 100, 72, None),
    ]
    rows = [
        (path, "t", None, size, at(added), removed and at(removed))
        for path, size, added, removed in manifest_entries
    ]
    storage_df = operations.storage_by_day(
        make_df(spark, weather.FILE_MANIFEST_SCHEMA, *rows)
    )
    columns = ("day(day)", "files_added", "files_retired", "live_files", "live_bytes")
    assert values(storage_df, *columns) == [
        (1, 2, 0, 2, 107),
        (3, 0, 1, 1, 7),
        (4, 1, 0, 2, 107),
    ]


def test_hourly_resample_distributes_long_gap_across_partitions(spark):
    hourly_df = series.hourly_resample(
        make_silver_df(
            spark,
            make_reading(),
            make_reading(last_updated_epoch=START_EPOCH + 2_000_000 * HOUR),
        )
    )
    rows_per_partition = values(
        hourly_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == 2_000_001 and max(rows_per_partition) < 500_000
    epoch_millis_df = make_silver_df(
        spark, make_reading(), make_reading(last_updated_epoch=START_EPOCH * 1000)
    )
    assert len(series.hourly_resample(epoch_millis_df).take(3)) == 3
