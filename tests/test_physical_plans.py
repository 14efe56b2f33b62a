"""Physical plan tests for scalability: shuffles, column pruning, predicate pushdown and broadcast joins."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger import session, weather
from skyledger.operators.json_parse import extract_fields
from skyledger.operators.merge import apply_changes, upsert_changes, upsert_unique
from skyledger.operators.rules import filter_valid_rows
from skyledger.plans import queries as plans
from skyledger.reports import queries as reports
from skyledger.sources.inputs import PAYLOADS, SILVER, read_input
from tests.compare import get_explain_plan


def _get_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (plans.flatten_observations, 0),
        (plans.fact_observations, 0),
        (plans.latest_batch, 0),
        (plans.daily_metrics, 1),
        (plans.batch_row_counts, 1),
        (reports.temperature_trends, 1),
        (reports.temperature_spikes, 1),
        (reports.approx_weather_quantiles, 1),
    ],
    ids=lambda param: getattr(param, "__name__", param),
)
def test_query_has_expected_shuffle_count_and_no_python_udfs(
    spark, data_dir, query, shuffles
):
    plan = get_explain_plan(query(spark, data_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


def test_json_is_flattened_in_the_jvm_without_a_shuffle(spark, data_dir):
    flattened_df = extract_fields(
        read_input(spark, data_dir, PAYLOADS), "json_str", weather.OBSERVATION_FIELDS
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_explain_plan(flattened_df))


def test_repartitions_only_inputs_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    input_dfs = (
        spark.range(100, numPartitions=num_partitions)
        for num_partitions in (1, cores + 1)
    )
    assert [
        "Repartition"
        in get_explain_plan(session.repartition_across_cores(df), "extended")
        for df in input_dfs
    ] == [True, False]


def test_dashboard_prunes_unused_columns(spark, data_dir):
    scanned_columns = re.findall(
        r"(\w+):",
        _get_read_schemas(
            get_explain_plan(reports.temperature_trends(spark, data_dir))
        ),
    )
    assert sorted(scanned_columns) == [
        "country",
        "last_updated",
        "name",
        "region",
        "temp_celsius",
    ]


@pytest.mark.parametrize(
    "query", [reports.forecast_accuracy, reports.fill_gaps_from_history]
)
def test_day_report_scan_prunes_hourly_arrays(spark, data_dir, query):
    assert "hour:" not in _get_read_schemas(get_explain_plan(query(spark, data_dir)))


def test_load_pushes_down_filters_and_deduplicates_before_single_shuffle(
    spark, data_dir
):
    valid_df = filter_valid_rows(
        plans.flatten_observations(spark, data_dir), weather.RULES
    )
    target_df = read_input(spark, data_dir, SILVER)
    plan = get_explain_plan(
        upsert_unique(target_df, valid_df, weather.SILVER_KEY, weather.SILVER_VERSION)
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(current.humidity,100\)", plan)
    operators = re.findall(r"\(\d+\) (WindowGroupLimit|Exchange)", plan)
    assert operators == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_small_upsert_does_not_shuffle_unchanged_target_rows(spark, data_dir):
    target_df = read_input(spark, data_dir, SILVER)
    updates_df = session.checkpoint_eagerly(
        target_df.limit(3).withColumn("batch_id", F.lit("late"))
    )
    changes_df = upsert_changes(
        target_df, updates_df, weather.SILVER_KEY, weather.SILVER_VERSION
    )
    plan_after_scan = get_explain_plan(changes_df).partition(") Scan parquet")[2]
    assert (
        re.findall(r"\(\d+\) (\w+Join|Exchange)", plan_after_scan)[0]
        == "BroadcastHashJoin"
    )
    merged_df = apply_changes(
        target_df, session.checkpoint_eagerly(changes_df), weather.SILVER_KEY
    )
    assert not re.search(r"\(\d+\) Exchange", get_explain_plan(merged_df))
    assert (merged_df.count(), merged_df.where("batch_id = 'late'").count()) == (
        target_df.count(),
        3,
    )


def test_duplicate_keys_are_broadcast_joined_before_aggregating_facts(spark, data_dir):
    operators = re.findall(
        r"\(\d+\) (\w+Join|HashAggregate)",
        get_explain_plan(reports.duplicate_fact_keys(spark, data_dir)),
    )
    assert operators[0] == "BroadcastHashJoin"


def test_table_is_broadcast_only_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    has_hint = [
        "ResolvedHint"
        in get_explain_plan(session.broadcast_if_small(spark.range(n)), "extended")
        for n in (10, 11)
    ]
    assert has_hint == [True, False]
