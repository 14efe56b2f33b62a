"""Tests for warehouse jobs on small date-partitioned tables: reruns, failure recovery and corrections."""

from unittest.mock import Mock

import pytest

from skyledger import weather
from skyledger.plans import audit, gold, recovery, refresh, silver, workflow
from skyledger.plans.warehouse import Warehouse
from skyledger.reports.dashboards import temperature_trends
from skyledger.sources.table import Table, partition_of
from tests.builders import (
    at,
    make_bronze_df,
    key_of,
    make_payloads_df,
    make_reading,
    make_silver_df,
    make_df,
)
from tests.compare import assert_df_equal, values

FIRST_BATCH = [
    make_reading("Alba", 1),
    make_reading("Alba", 2, temp_celsius=11.0),
    make_reading("Alba", 2, temp_celsius=11.0),
    make_reading("Brig", 3),
    make_reading("Cove", 4),
    make_reading("Dale", -30),
    make_reading("Alba", 5, humidity=-1),
    make_reading("Alba", 5, humidity=-1),
]
SECOND_BATCH = [
    make_reading("Alba", 2, batch=2, temp_celsius=20.0),
    make_reading("Alba", 1, batch=2, temp_celsius=None),
    make_reading(
        "Alba", 30, batch=2, last_updated="junk", condition_code=7, condition="Fog"
    ),
    make_reading("Brig", 3, batch=2, last_updated="2024-04-02 0:00"),
    make_reading("Cove", 4, batch=2, region="South"),
]
TABLES = ("quarantine", "silver", "locations", "conditions", "facts", "daily")


def _get_unchanged_partitions(manifest_before, manifest_after) -> set[str]:
    return {
        partition_of(path)
        for path in set(manifest_before.paths) & set(manifest_after.paths)
    }


def test_load_silver_upserts_idempotently(spark, warehouse):
    silver.load_silver(warehouse, make_bronze_df(spark, *FIRST_BATCH))
    manifest_before = warehouse.silver.manifest()
    for _ in range(2):
        silver.load_silver(warehouse, make_bronze_df(spark, *SECOND_BATCH))
    assert_df_equal(
        warehouse.silver.read(),
        make_silver_df(
            spark, FIRST_BATCH[0], FIRST_BATCH[5], SECOND_BATCH[0], *SECOND_BATCH[2:]
        ),
    )
    quarantined_rows = values(warehouse.quarantine.read(), "batch_id", "failed_rules")
    assert quarantined_rows == [("b1", "humidity")] * 2 + [("b2", "temp_celsius")]
    assert _get_unchanged_partitions(manifest_before, warehouse.silver.manifest()) == {
        "2024-03-30"
    }


def test_load_silver_diffs_only_matched_partitions_and_invalid_rows_cause_no_rewrite(
    spark, warehouse, monkeypatch
):
    silver.load_silver(warehouse, make_bronze_df(spark, *FIRST_BATCH))
    manifest_before = warehouse.silver.manifest()
    upsert_spy = Mock(wraps=silver.upsert_changes)
    monkeypatch.setattr(silver, "upsert_changes", upsert_spy)
    silver.load_silver(
        warehouse,
        make_bronze_df(
            spark,
            make_reading("Esk", 6, batch=2),
            make_reading("Dale", -30, 2, humidity=-1),
        ),
    )
    assert values(upsert_spy.call_args.args[0], "name") == ["Dale"]
    assert values(
        silver.read_changes_between(warehouse, 1, 2), "change_type", "name"
    ) == [("insert", "Esk")]
    assert _get_unchanged_partitions(manifest_before, warehouse.silver.manifest()) == {
        "2024-03-30",
        "2024-04-01",
    }


def test_inserts_are_append_only_and_updates_match_across_all_partition_files(
    spark, warehouse
):
    inserts = [
        make_reading("Alba", 1),
        make_reading("Brig", 2, batch=2),
        make_reading("Cove", 3, batch=3),
    ]
    for row in inserts:
        silver.load_silver(warehouse, make_bronze_df(spark, row))
    assert (
        len(warehouse.silver.manifest().paths),
        warehouse.silver.manifest().retired,
    ) == (3, {})
    correction = make_reading("Brig", 2, batch=4, temp_celsius=-3.0)
    silver.load_silver(warehouse, make_bronze_df(spark, correction))
    assert_df_equal(
        warehouse.silver.read(),
        make_silver_df(spark, inserts[0], correction, inserts[2]),
    )


def test_same_named_cities_collide_unless_key_includes_region_and_country(
    spark, warehouse, tmp_path
):
    bronze_df = make_bronze_df(
        spark, make_reading("Alba"), make_reading("Alba", country="Elsewhere")
    )
    extended_key_warehouse = Warehouse(
        spark,
        str(tmp_path / "wide"),
        silver_key=(*weather.SILVER_KEY, "region", "country"),
    )
    for target in (warehouse, extended_key_warehouse):
        silver.load_silver(target, bronze_df)
    assert (
        warehouse.silver.read().count(),
        extended_key_warehouse.silver.read().count(),
    ) == (1, 2)


def test_replayed_batch_preserves_newer_rows_and_replaces_its_quarantined_rows(
    spark, warehouse
):
    warehouse.bronze.append(make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH))
    silver.load_batches(
        warehouse, make_df(spark, "batch_id string", ("b2",), ("b1",), ("unknown",))
    )
    silver.load_batches(
        warehouse,
        make_df(spark, "batch_id string", ("b1",)),
        weather.RULES | {"humidity": "true"},
    )
    assert values(warehouse.silver.read().filter("name = 'Alba'"), "temp_celsius") == [
        10.0,
        10.0,
        10.0,
        20.0,
    ]
    assert values(warehouse.quarantine.read(), "batch_id") == ["b2"]


def test_release_quarantined_moves_valid_rows_to_silver_and_deduplicates_the_rest(
    spark, warehouse
):
    null_solar = {"solar_radiation": None}
    quarantined_rows = [
        make_reading("Alba", 1, temp_celsius=5.0, **null_solar),
        make_reading("Brig", **null_solar),
        make_reading("Brig", batch=2, **null_solar),
    ]
    warehouse.silver.append(make_silver_df(spark, make_reading("Alba", 1)))
    warehouse.quarantine.append(
        make_silver_df(
            spark, *quarantined_rows, *[make_reading("Cove", solar_radiation=-1.0)] * 3
        )
    )
    outcomes_df = silver.release_quarantined(warehouse, weather.RULES_SOLAR_OPTIONAL)
    assert silver.release_quarantined(warehouse, weather.RULES_SOLAR_OPTIONAL).isEmpty()
    cleared_counts = values(outcomes_df, "name", "outcome", "rows_cleared")
    assert cleared_counts == [("Alba", "already_present", 1), ("Brig", "released", 2)]
    assert_df_equal(
        warehouse.silver.read(),
        make_silver_df(spark, make_reading("Alba", 1), quarantined_rows[2]),
    )
    assert values(warehouse.quarantine.read(), "name", "failed_rules") == [
        ("Cove", "solar_radiation")
    ]


def test_incremental_runs_match_full_refresh(spark, tmp_path):
    third_batch = [
        make_reading("Cove", 4, batch=3, last_updated="2024-04-03 1:00"),
        make_reading("Alba", 30, batch=3),
    ]
    full_warehouse = Warehouse(spark, str(tmp_path / "full"))
    incremental_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    for batch in (FIRST_BATCH, SECOND_BATCH, third_batch):
        payloads_df = make_payloads_df(spark, *batch)
        workflow.run_workflow(full_warehouse, payloads_df)
        workflow.run_workflow(incremental_warehouse, payloads_df, incremental=True)
        for table in TABLES:
            assert_df_equal(
                getattr(incremental_warehouse, table).read(),
                getattr(full_warehouse, table).read(),
            )
    assert values(
        incremental_warehouse.run_log.read(),
        "batch_id",
        "bronze_count",
        "silver_count",
        "gold_fact_count",
        "status",
    ) == [
        ("b1", 8, 5, 5, "SUCCESS"),
        ("b2", 5, 4, 4, "SUCCESS"),
        ("b3", 2, 2, 2, "SUCCESS"),
    ]
    failed_checks_df = incremental_warehouse.quality_log.read().filter(
        "status = 'FAILED'"
    )
    assert values(failed_checks_df, "batch_id", "failed_records") == [
        ("b1", 2),
        ("b2", 1),
    ]

    workflow.run_workflow(full_warehouse, payloads_df)
    for table in ("bronze", *TABLES):
        assert_df_equal(
            getattr(full_warehouse, table).read(),
            getattr(incremental_warehouse, table).read(),
        )


def test_refresh_rewrites_only_changed_partitions_and_drops_stale_daily_rows(
    spark, warehouse
):
    silver.load_silver(warehouse, make_bronze_df(spark, *FIRST_BATCH))
    gold.build_gold(warehouse)
    facts_manifest = warehouse.facts.manifest()
    daily_manifest = warehouse.daily.manifest()
    silver.load_silver(warehouse, make_bronze_df(spark, *SECOND_BATCH))
    affected_df = refresh.refresh_gold(warehouse)
    assert refresh.refresh_gold(warehouse).isEmpty()

    brig_filter = f"location_key = '{key_of('Brig')}'"
    assert values(affected_df.filter(brig_filter), "day(observation_date)") == [1, 2]
    assert values(
        warehouse.daily.read().filter(brig_filter), "day(observation_date)"
    ) == [2]
    assert {key_of("Cove"), key_of("Cove", "South")} <= set(
        values(warehouse.facts.read(), "location_key")
    )
    assert _get_unchanged_partitions(facts_manifest, warehouse.facts.manifest()) == {
        "2024-03-30"
    }
    assert _get_unchanged_partitions(daily_manifest, warehouse.daily.manifest()) == {
        "2024-03-30"
    }
    assert_df_equal(warehouse.daily.read(), gold.daily_metrics(warehouse.facts.read()))


def _raise_interrupted(*_, **__):
    raise InterruptedError


def _assert_gold_is_current(warehouse):
    assert_df_equal(warehouse.daily.read(), gold.daily_metrics(warehouse.facts.read()))
    assert (
        gold.to_facts(warehouse.silver.read())
        .subtract(warehouse.facts.read())
        .isEmpty()
    )
    assert_df_equal(
        warehouse.locations.read(),
        gold.build_location_dimension(warehouse.silver.read()),
    )
    assert_df_equal(
        warehouse.conditions.read(),
        gold.build_condition_dimension(warehouse.silver.read()),
    )


@pytest.mark.parametrize(
    ("table", "incremental"), [("daily", True), ("facts", True), ("daily", False)]
)
def test_retried_gold_update_clears_previous_date_of_moved_fact(
    spark, warehouse, monkeypatch, table, incremental
):
    warehouse.facts.append(gold.to_facts(make_silver_df(spark, make_reading())))
    warehouse.silver.append(
        make_silver_df(spark, make_reading(batch=2, region="South", condition_code=7))
    )
    gold.build_gold(warehouse)
    silver.merge_readings(
        warehouse,
        make_silver_df(spark, make_reading(batch=3, last_updated="2024-04-05 0:00")),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(warehouse, table), "publish", _raise_interrupted)
        workflow.update_gold(warehouse, incremental)
    workflow.update_gold(warehouse, incremental=True)
    _assert_gold_is_current(warehouse)


def test_refresh_for_new_day_skips_silver_scan_and_prunes_fact_partitions(
    spark, warehouse, monkeypatch
):
    history = [make_reading(hours=24 * day) for day in range(8)] + [
        make_reading(hours=25, last_updated="2024-04-09 3:00")
    ]
    silver.merge_readings(warehouse, make_silver_df(spark, *history))
    gold.build_gold(warehouse)
    silver.merge_readings(
        warehouse,
        make_silver_df(
            spark,
            make_reading(hours=24 * 8, latitude=5.0),
            make_reading("Brig", 24 * 8),
        ),
    )

    scanned_partitions = set()
    read_paths = Table.read_paths

    def track_read_paths(table, manifest, paths):
        scanned_partitions.update((table.name, partition_of(path)) for path in paths)
        return read_paths(table, manifest, paths)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read_paths", track_read_paths)
        refresh.refresh_gold(warehouse)
    assert {
        day for name, day in scanned_partitions if name == warehouse.silver.name
    } == set()
    assert {
        day for name, day in scanned_partitions if name == warehouse.facts.name
    } == {"2024-04-02", "2024-04-08"}
    _assert_gold_is_current(warehouse)


def test_change_feed_is_written_exactly_once_after_interrupted_merge(
    spark, warehouse, monkeypatch
):
    silver.merge_readings(warehouse, make_silver_df(spark, make_reading()))
    correction_df = make_silver_df(spark, make_reading(batch=2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.silver, "publish", _raise_interrupted)
        silver.merge_readings(warehouse, correction_df)
    silver.merge_readings(warehouse, correction_df)
    assert_df_equal(warehouse.silver.read(), correction_df)
    assert values(
        warehouse.changes.read(), "silver_version", "change_type", "batch_id"
    ) == [
        (1, "insert", "b1"),
        (2, "update_postimage", "b2"),
        (2, "update_preimage", "b1"),
    ]
    paths_before = warehouse.silver.manifest().paths
    silver.merge_readings(
        warehouse,
        make_silver_df(
            spark, make_reading(batch=2), make_reading("Brig", batch=3, humidity=-1)
        ),
    )
    assert warehouse.silver.manifest().paths == paths_before


def test_gold_requires_full_rebuild_after_silver_is_replaced(spark, warehouse):
    silver.merge_readings(warehouse, make_silver_df(spark, make_reading()))
    gold.build_gold(warehouse)
    silver.replace_readings(warehouse, make_silver_df(spark, make_reading("Brig")))
    assert not refresh.can_refresh(warehouse)


def test_other_sessions_and_dashboard_read_current_gold(spark, tmp_path):
    catalog_warehouse = Warehouse(
        spark, str(tmp_path / "served, by name"), database="weather"
    )
    reader_session = spark.newSession()
    catalog_warehouse.run_log.create()
    assert reader_session.sql("SELECT batch_id FROM weather.pipeline_runs").isEmpty()
    for num_days in (1, 3):
        silver.merge_readings(
            catalog_warehouse,
            make_silver_df(
                spark, *(make_reading(hours=24 * day) for day in range(num_days))
            ),
        )
        gold.build_gold(catalog_warehouse)
        assert_df_equal(
            reader_session.sql("SELECT * FROM weather.gld_daily_weather_metrics"),
            catalog_warehouse.daily.read(),
        )
    assert_df_equal(
        reader_session.table("weather.slv_weather_observations"),
        catalog_warehouse.silver.read(),
    )
    dashboard_df = gold.temperature_dashboard(catalog_warehouse)
    assert_df_equal(dashboard_df, temperature_trends(catalog_warehouse.silver.read()))
    assert all("/gold/" in file for file in dashboard_df.inputFiles())


@pytest.mark.parametrize(
    ("module", "task", "statuses"),
    [(audit, "log_checks", ["FAILED"]), (workflow, "maintain", ["SUCCESS", "FAILED"])],
)
def test_audit_or_maintenance_failure_marks_run_as_failed(
    spark, warehouse, monkeypatch, module, task, statuses
):
    warehouse.bronze.append(make_bronze_df(spark, make_reading()))
    monkeypatch.setattr(module, task, _raise_interrupted)
    with pytest.raises(InterruptedError):
        workflow.run_workflow(warehouse)
    assert [
        status
        for _, status in values(
            warehouse.run_log.read(), "execution_timestamp", "status"
        )
    ] == statuses


def test_task_failure_is_logged_and_skips_downstream_tasks(
    spark, warehouse, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is full")

    monkeypatch.setattr(workflow, "load_silver", raise_storage_error)
    with pytest.raises(OSError, match="storage is full"):
        workflow.run_workflow(warehouse, make_payloads_df(spark, *FIRST_BATCH))
    assert values(warehouse.run_log.read(), "batch_id", "status", "bronze_count") == [
        ("b1", "FAILED", 8)
    ]
    assert not warehouse.daily.exists()
    assert not warehouse.quality_log.exists()


@pytest.mark.parametrize(
    "stop_after", ["slv_invalid_records", "slv_weather_observations"]
)
def test_interrupted_load_resumes_from_persisted_state(spark, warehouse, stop_after):
    def interrupt_after_write(table_name):
        if table_name == stop_after:
            raise InterruptedError

    warehouse.bronze.append(make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH))
    recovery.load_pending(warehouse, before=at(48))
    first_load_manifest = warehouse.quarantine.manifest()
    with pytest.raises(InterruptedError):
        recovery.load_pending(warehouse, on_written=interrupt_after_write)
    for _ in range(2):
        recovery.load_pending(Warehouse(spark, warehouse.root))

    assert values(warehouse.quarantine.read(), "batch_id") == ["b1", "b1", "b2"]
    assert values(warehouse.silver.read(), "batch_id") == ["b1"] * 2 + ["b2"] * 4
    assert values(warehouse.facts.read(), "batch_id") == ["b1"] * 3 + ["b2"] * 4
    runs = values(warehouse.run_log.read(), "batch_id", "status")
    assert runs == [("b1", "SUCCESS"), ("b2", "FAILED"), ("b2", "SUCCESS")]
    assert _get_unchanged_partitions(
        first_load_manifest, warehouse.quarantine.manifest()
    ) == {"2024-04-02"}


def test_rebuild_overwrites_downstream_tables_and_leaves_bronze_unchanged(
    spark, warehouse
):
    warehouse.bronze.append(make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH))
    bronze_manifest = warehouse.bronze.manifest()
    stale_df = make_silver_df(spark, make_reading("Gone")).selectExpr("*", "1 AS stray")
    warehouse.silver.append(stale_df)
    warehouse.facts.append(gold.to_facts(stale_df, "stray"))
    recovery.rebuild(warehouse)
    assert warehouse.bronze.manifest() == bronze_manifest
    assert warehouse.silver.schema().names == list(weather.SILVER_COLUMNS)
    assert warehouse.facts.schema().names == list(weather.FACT_COLUMNS)
    assert values(warehouse.locations.read(), "city") == [
        "Alba",
        "Brig",
        "Cove",
        "Dale",
    ]
    assert values(warehouse.daily.read(), "sum(total_observations)") == [6]


def test_duplicate_facts_fail_audit_until_deduplicated(spark, warehouse):
    rows = [
        make_reading(batch=1),
        make_reading(batch=1),
        make_reading(batch=2, feels_like_celsius=None),
        make_reading("Brig", 30, batch=2),
    ]
    warehouse.bronze.append(make_bronze_df(spark, *rows))
    warehouse.facts.append(gold.to_facts(make_silver_df(spark, *rows)))
    manifest_before = warehouse.facts.manifest()
    columns = (
        "check_name",
        "status",
        "failed_records",
        "batch_id",
        "gold_fact_count",
        "run_status",
    )
    assert values(audit.audit_batch(warehouse), *columns) == [
        ("fact_uniqueness_check", "FAILED", 1, "b2", 2, "SUCCESS"),
        ("quarantine_record_check", "PASSED", 0, "b2", 2, "SUCCESS"),
    ]
    gold.deduplicate_facts(warehouse.facts)
    assert_df_equal(
        warehouse.facts.read(), gold.to_facts(make_silver_df(spark, *rows[2:]))
    )
    assert _get_unchanged_partitions(manifest_before, warehouse.facts.manifest()) == {
        "2024-04-02"
    }
    assert (
        values(audit.audit_batch(warehouse, "b1"), "status", "gold_fact_count")
        == [("PASSED", 0)] * 2
    )
    assert (warehouse.quality_log.read().count(), warehouse.run_log.read().count()) == (
        4,
        2,
    )


def test_audit_of_empty_warehouse_returns_no_rows(warehouse):
    assert audit.audit_batch(warehouse).isEmpty()
    assert warehouse.quality_log.exists()
    assert warehouse.run_log.exists()
