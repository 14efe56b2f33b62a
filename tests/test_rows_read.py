"""Tests that jobs avoid redundant scans of their input. All readings are synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.plans import audit, bronze, gold, refresh, silver, workflow
from skyledger.plans.warehouse import Warehouse
from tests.builders import (
    make_bronze_df,
    make_payloads_df,
    make_reading,
    make_silver_df,
)
from tests.compare import assert_df_equal, get_explain_plan, values

READINGS = [
    make_reading(name, hours) for name in ("Alba", "Brig") for hours in (1, 2, 30)
]


def _with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    count_read_udf = F.udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(count_read_udf()), read_counter


def test_gold_build_scans_silver_once_for_facts_and_once_for_dimensions(
    spark, warehouse, monkeypatch
):
    df, read_counter = _with_read_counter(make_silver_df(spark, *READINGS))
    monkeypatch.setattr(warehouse.silver, "read", lambda: df)
    gold.build_gold(warehouse)
    assert read_counter.value == 2 * len(READINGS)


def test_shared_dimension_scan_handles_nulls_duplicates_and_ties(spark):
    null_row = dict.fromkeys(make_reading())
    edge_cases = [
        *READINGS,
        *READINGS,
        null_row,
        make_reading(None, condition=None),
        make_reading(hours=30, latitude=2.0, condition=""),
    ]
    for df in (
        make_silver_df(spark, *edge_cases),
        make_silver_df(spark, *READINGS),
        make_silver_df(spark),
    ):
        location_readings_df, condition_readings_df = (
            gold.get_latest_dimension_readings(df)
        )
        assert_df_equal(
            gold.build_location_dimension(location_readings_df),
            gold.build_location_dimension(df),
        )
        assert_df_equal(
            gold.build_condition_dimension(condition_readings_df),
            gold.build_condition_dimension(df),
        )


def test_ingestion_limits_duplicate_check_to_incoming_batch_ids(
    spark, warehouse, monkeypatch
):
    initial_df = make_payloads_df(
        spark, make_reading(batch=2), make_reading(batch_id=None), make_reading()
    )
    bronze.ingest_payloads(warehouse.bronze, initial_df)
    plans = []
    original_is_empty = type(initial_df).isEmpty
    monkeypatch.setattr(
        type(initial_df),
        "isEmpty",
        lambda df: plans.append(get_explain_plan(df)) or original_is_empty(df),
    )
    incoming_df = make_payloads_df(
        spark, make_reading(batch=2), make_reading(batch_id=None), make_reading(batch=3)
    )
    bronze.ingest_payloads(warehouse.bronze, incoming_df)
    assert any("In(batch_id, [b2,b3])" in plan for plan in plans)
    assert values(warehouse.bronze.read(), "batch_id") == [None, None, "b1", "b2", "b3"]


def test_silver_load_scans_input_at_most_five_times(spark, warehouse):
    silver.load_silver(
        warehouse, make_bronze_df(spark, *READINGS, make_reading("Cove", humidity=-1))
    )
    df, read_counter = _with_read_counter(make_bronze_df(spark, *READINGS))
    silver.load_silver(warehouse, df, keep_newer=True)
    assert read_counter.value <= 5 * len(READINGS)
    assert warehouse.quarantine.read().isEmpty()
    assert_df_equal(warehouse.silver.read(), make_silver_df(spark, *READINGS))


@pytest.mark.parametrize(
    "epochs",
    [[], [None], [None, -(2**63), 0, 0]],
    ids=["no rows", "null", "odd and repeated"],
)
def test_silver_load_matches_separate_quarantine_and_merge_steps(
    spark, warehouse, tmp_path, epochs
):
    def make_rows(epochs, **overrides):
        variants = ({}, {"name": None, "batch_id": None}, {"ingestion_timestamp": None})
        rows = [
            make_reading(last_updated_epoch=epoch, **variant, **overrides)
            for epoch in epochs
            for variant in variants
        ]
        return [*rows, *(row | {"humidity": -1} for row in rows)]

    rules = {"humidity": "humidity >= 0"}
    reference_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    existing_df = make_silver_df(spark, *make_rows([None, -(2**63), 0, 7]))
    incoming_rows = make_rows(epochs, temp_celsius=20.0)
    for target in (warehouse, reference_warehouse):
        target.silver.append(existing_df)
        target.quarantine.append(existing_df)
    silver.load_silver(warehouse, make_bronze_df(spark, *incoming_rows), rules)
    silver.quarantine_rejects(
        reference_warehouse, make_silver_df(spark, *incoming_rows), rules
    )
    silver.merge_readings(
        reference_warehouse, make_silver_df(spark, *incoming_rows), rules
    )
    for table in ("silver", "quarantine", "changes"):
        assert_df_equal(
            getattr(warehouse, table).read(), getattr(reference_warehouse, table).read()
        )


def test_workflow_finds_latest_batch_without_rescanning_bronze(
    spark, warehouse, monkeypatch
):
    tied_invalid_row = make_reading(None, batch=2, batch_id="b3")
    null_timestamp_row = make_reading(batch=9, ingestion_timestamp=None)
    warehouse.bronze.append(
        make_bronze_df(
            spark,
            *READINGS,
            make_reading(batch=2),
            tied_invalid_row,
            null_timestamp_row,
        )
    )
    monkeypatch.setattr(
        audit, "latest_batch", latest_batch_spy := Mock(wraps=audit.latest_batch)
    )
    assert values(workflow.run_workflow(warehouse), "batch_id") == ["b3", "b3"]
    assert latest_batch_spy.call_args.args[0].inputFiles() == []


def test_refresh_matches_changed_facts_only_once(spark, warehouse, monkeypatch):
    warehouse.silver.append(make_silver_df(spark, *READINGS))
    gold.build_gold(warehouse)
    changed_df = make_silver_df(
        spark,
        make_reading("Alba", 1, batch=2, temp_celsius=20.0),
        make_reading("Cove", 3, batch=2),
    )
    silver.merge_readings(warehouse, changed_df)
    incoming_df, read_counter = _with_read_counter(
        refresh.staged(gold.to_facts(changed_df))
    )
    monkeypatch.setattr(refresh, "staged", lambda _: incoming_df)
    refresh.refresh_gold(warehouse)
    # One scan each for affected dates, key matching, matches on other dates, the daily table and the fact table.
    assert read_counter.value <= 5 * changed_df.count()
    assert_df_equal(warehouse.facts.read(), gold.to_facts(warehouse.silver.read()))


def test_refresh_updates_duplicate_facts_across_date_partitions(spark, warehouse):
    duplicate_rows = [
        make_reading(last_updated=text)
        for text in ("2024-04-01 0:00", "2024-04-01 0:00", "2024-04-20 0:00", None)
    ]
    unchanged_rows = [make_reading(hours=1), make_reading(last_updated_epoch=None)]
    warehouse.facts.append(
        gold.to_facts(make_silver_df(spark, *duplicate_rows, *unchanged_rows))
    )
    gold.build_gold(warehouse)
    updated_row = make_reading(batch=2, temp_celsius=20.0)
    null_key_row = make_reading(batch=2, last_updated_epoch=None)
    silver.merge_readings(
        warehouse, make_silver_df(spark, updated_row, null_key_row), rules={}
    )
    refresh.refresh_gold(warehouse)
    expected_df = gold.to_facts(
        make_silver_df(
            spark, *[updated_row] * len(duplicate_rows), *unchanged_rows, null_key_row
        )
    )
    assert_df_equal(warehouse.facts.read(), expected_df)
    assert_df_equal(warehouse.daily.read(), gold.daily_metrics(expected_df))


def test_refresh_scans_changed_readings_once_for_both_dimensions(
    spark, warehouse, monkeypatch
):
    gold.build_gold(warehouse)
    silver.merge_readings(warehouse, make_silver_df(spark, *READINGS))
    read_counters_by_key = {}
    original_deduplicated = refresh.deduplicated

    def deduplicate_with_counter(df, keys, version):
        df, read_counters_by_key[tuple(keys)] = _with_read_counter(
            original_deduplicated(df, keys, version)
        )
        return df

    monkeypatch.setattr(refresh, "deduplicated", deduplicate_with_counter)
    refresh.refresh_gold(warehouse)
    assert read_counters_by_key[tuple(warehouse.silver_key)].value == len(READINGS)
    assert_df_equal(
        warehouse.locations.read(),
        gold.build_location_dimension(warehouse.silver.read()),
    )
    assert_df_equal(
        warehouse.conditions.read(),
        gold.build_condition_dimension(warehouse.silver.read()),
    )


def test_fact_merge_limits_matching_to_target_epoch_range(
    spark, warehouse, monkeypatch
):
    null_key_row = make_reading(last_updated_epoch=None)
    warehouse.facts.append(
        gold.to_facts(
            make_silver_df(spark, null_key_row, *[make_reading(hours=2, batch=0)] * 2)
        )
    )
    monkeypatch.setattr(
        merge, "split_repeats", split_repeats_spy := Mock(wraps=merge.split_repeats)
    )
    gold.merge_facts(
        warehouse.facts, gold.to_facts(make_silver_df(spark, null_key_row, *READINGS))
    )
    assert split_repeats_spy.call_args.args[0].filter("NOT _stored").count() == 2
    assert_df_equal(
        warehouse.facts.read(),
        gold.to_facts(
            make_silver_df(
                spark, null_key_row, null_key_row, make_reading(hours=2), *READINGS
            )
        ),
    )
