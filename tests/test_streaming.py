"""Tests for streaming jobs on date-partitioned tables: late data, duplicates and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import weather
from skyledger.plans.gold import daily_metrics, to_facts
from skyledger.streaming.jobs import LiveWarehouse
from skyledger.streaming.replay import (
    Replay,
    run_available_now,
    split_by_arrival_time,
    run_replays,
)
from tests.builders import (
    START_EPOCH,
    at,
    make_bronze_df,
    key_of,
    make_payloads_df,
    make_reading,
    make_silver_df,
    make_df,
    make_raw_payloads_df,
)
from tests.compare import assert_df_equal, values


@pytest.fixture
def live(warehouse) -> LiveWarehouse:
    return LiveWarehouse(warehouse)


def _replay_with_failure_before_commit(job, replay: Replay, table, monkeypatch) -> None:
    """Fail the second micro-batch between the table write and the checkpoint commit, so Spark reprocesses it."""
    writer = job(replay.stream)
    publish = table.publish

    def publish_then_fail(*args, **kwargs):
        publish(*args, **kwargs)
        raise ConnectionError("the cluster went away")

    replay.land_next()
    run_available_now(writer)
    replay.land_next()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "publish", publish_then_fail)
        run_available_now(writer)
    replay.land_next()
    run_available_now(writer)


def test_split_by_arrival_time_emits_each_row_once_with_tied_or_null_timestamps(spark):
    df = make_df(
        spark,
        "id int, seen timestamp",
        (0, None),
        *((n, at(min(n, 4))) for n in range(1, 12)),
    )
    first, second, third = (
        values(increment, "id") for increment in split_by_arrival_time(df, "seen")
    )
    assert first + second + third == list(range(12))


def test_payloads_are_ingested_exactly_once_with_schema_evolution(
    spark, live, monkeypatch
):
    # The truncated JSON payload is synthetic test data.
    payload_batches = [
        ['{"a": 1}', '{"a": '],
        ['{"a": 2}', '{"a": 2}'],
        ['{"a": 3, "b": {"c": 0.5}}'],
    ]
    replay = Replay(
        [
            make_raw_payloads_df(spark, *batch, batch=index)
            for index, batch in enumerate(payload_batches)
        ]
    )
    _replay_with_failure_before_commit(
        live.ingest_payloads, replay, live.warehouse.bronze, monkeypatch
    )
    assert values(live.warehouse.bronze.read(), "parsed", "a", "b.c") == [
        (False, None, None),
        (True, 1, None),
        (True, 2, None),
        (True, 2, None),
        (True, 3, 0.5),
    ]


def test_batch_split_across_micro_batches_is_fully_loaded_to_gold(
    spark, live, monkeypatch
):
    increments = [
        [make_reading(hours=1), make_reading(cloud=-1)],
        [make_reading(hours=2)],
        [make_reading(hours=3), make_reading(cloud=-1)],
    ]
    replay = Replay([make_payloads_df(spark, *rows) for rows in increments])
    _replay_with_failure_before_commit(
        live.load_all_layers, replay, live.warehouse.facts, monkeypatch
    )
    assert values(live.warehouse.daily.read(), "total_observations") == [3]
    assert live.warehouse.quarantine.read().count() == 2


def test_invalid_rows_are_quarantined_once_and_older_batch_does_not_overwrite_newer(
    spark, live, monkeypatch
):
    newer = make_reading(batch=3, temp_celsius=20.0)
    invalid = make_reading("Brig", cloud=101)
    replay = Replay(
        [
            make_bronze_df(spark, newer, invalid),
            make_bronze_df(spark, invalid, invalid),
            make_bronze_df(spark, make_reading(batch=2)),
        ]
    )
    _replay_with_failure_before_commit(
        live.load_silver, replay, live.warehouse.quarantine, monkeypatch
    )
    assert_df_equal(live.warehouse.silver.read(), make_silver_df(spark, newer))
    assert values(live.warehouse.quarantine.read(), "failed_rules") == ["cloud"] * 3


def test_streaming_daily_metrics_match_batch_results(spark, live, monkeypatch):
    increments = [
        [
            make_reading(hours=1, temp_celsius=1.004),
            make_reading(hours=900),
            make_reading(hours=2, last_updated="junk"),
        ],
        [
            make_reading(hours=3, temp_celsius=1.004, feels_like_celsius=None),
            make_reading(hours=4, last_updated=""),
        ],
        [
            make_reading(hours=5, temp_celsius=1.007),
            make_reading(hours=-900, feels_like_celsius=None),
        ],
    ]
    replay = Replay([make_silver_df(spark, *rows) for rows in increments])
    _replay_with_failure_before_commit(
        live.track_daily_metrics, replay, live.daily.table, monkeypatch
    )
    all_readings_df = make_silver_df(
        spark, *(row for rows in increments for row in rows)
    )
    assert_df_equal(live.daily.read(), daily_metrics(to_facts(all_readings_df)))
    assert 1.01 in values(live.daily.read(), "avg_temp_celsius")


def test_batch_health_is_aggregated_across_micro_batches(spark, live, monkeypatch):
    null_epoch_reading = make_reading(batch=2, last_updated_epoch=None)
    replay = Replay(
        [
            make_bronze_df(spark, make_reading()),
            make_bronze_df(spark, make_reading(cloud=-1)),
            make_bronze_df(spark, null_epoch_reading),
        ]
    )
    _replay_with_failure_before_commit(
        live.track_health, replay, live.health, monkeypatch
    )
    assert values(live.health.read(), "*") == [
        ("b1", 2, 1, "FAILED", at(24), 86400),
        ("b2", 1, 1, "FAILED", at(48), None),
    ]


def test_current_conditions_apply_corrections_and_ignore_late_or_invalid_readings(
    spark, live
):
    first_df = make_bronze_df(spark, make_reading(hours=5), make_reading("Brig"))
    second_df = make_bronze_df(
        spark,
        make_reading(hours=5, batch=2, temp_celsius=12.0),
        make_reading(hours=4, batch=3, temp_celsius=13.0),
        make_reading(hours=6, batch=3, humidity=None),
    )
    run_replays(live.track_conditions, Replay([first_df, second_df]))
    assert values(live.conditions.read(), "city", "temp_celsius") == [
        ("Alba", 12.0),
        ("Brig", 10.0),
    ]


def test_late_reading_triggers_alert_when_window_reaches_threshold(spark, live):
    first_df = make_silver_df(
        spark,
        make_reading(hours=18, precipitation_mm=19.9),
        make_reading(hours=500, gust_speed=61.9),
    )
    run_replays(
        live.track_alerts,
        Replay(
            [
                first_df,
                make_silver_df(spark, make_reading(hours=0, precipitation_mm=0.1)),
            ]
        ),
    )
    assert values(live.alerts(), "*") == [(key_of(), at(0), 2, 20.0, 1.0, True, False)]


def test_late_reading_merges_two_rain_events(spark, live):
    def make_rain_df(*hours):
        return make_silver_df(
            spark, *(make_reading(hours=hour, precipitation_mm=0.1) for hour in hours)
        )

    run_replays(
        live.track_rain,
        Replay(
            [
                make_rain_df(0, 14, 21.25),
                make_silver_df(spark, make_reading(hours=3)),
                make_rain_df(7),
            ]
        ),
    )
    assert values(
        live.rain_events(),
        f"(start_epoch - {START_EPOCH}) / 3600",
        "readings",
        "total_mm",
    ) == [
        (0, 3, 0.3),
        (21.25, 1, 0.1),
    ]


def test_responses_match_requests_in_any_arrival_order_and_across_midnight(spark, live):
    def at_second(offset):
        return at(24 + offset / 3600)

    def make_requests_df(*request_ids):
        return make_df(
            spark,
            weather.REQUEST_SCHEMA,
            *((n, n, "b", "e", "q", None, None, at_second(-30)) for n in request_ids),
        )

    def make_responses_df(*responses):
        return make_df(
            spark,
            weather.RESPONSE_SCHEMA,
            *(
                (n, 1, status, 5, at_second(offset), None)
                for n, status, offset in responses
            ),
        )

    response_dfs = [
        make_responses_df((1, 200, 30), (9, 200, 0)),
        make_responses_df((2, 200, 31), (2, 200, -31), (3, 500, 0), (4, 200, 9)),
    ]
    run_replays(
        live.track_requests,
        Replay([make_requests_df(2, 3, 4), make_requests_df(1)]),
        Replay([*response_dfs, make_responses_df((4, 200, 5))]),
    )
    assert values(live.outcomes.read(), "request_id", "answered_at", "overdue") == [
        (1, at_second(30), False),
        (2, None, True),
        (3, None, True),
        (4, at_second(5), False),
    ]
