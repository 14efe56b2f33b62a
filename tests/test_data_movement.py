"""Jobs shuffle full rows only when necessary, even with too many keys to broadcast. All readings are synthetic."""

from unittest.mock import Mock

import pytest

from skyledger import session
from skyledger.plans import audit, gold, refresh, silver, workflow
from skyledger.sources.table import Table
from skyledger.sources.upkeep import compact, count_files
from skyledger.streaming.jobs import LiveWarehouse
from skyledger.streaming.replay import Replay, run_replays
from tests.builders import (
    make_bronze_df,
    make_payloads_df,
    make_reading,
    make_silver_df,
    make_df,
)
from tests.compare import assert_df_equal, get_explain_plan, values

EXISTING_ROWS = [make_reading(hours=i / 4) for i in range(200)]
UPDATED_ROWS = [
    make_reading(hours=5 * i, batch=2, temp_celsius=20.0) for i in range(10)
]
NEW_ROWS = [make_reading("Brig", i / 4, batch=2) for i in range(200)]
INVALID_ROWS = [make_reading("Cove", i / 4, batch=2, humidity=-1) for i in range(200)]
MERGED_ROWS = [
    *(row for i, row in enumerate(EXISTING_ROWS) if i % 20),
    *UPDATED_ROWS,
    *NEW_ROWS,
]
# Allows for the updated readings, the rows they replace and the daily aggregates, but not for any 200-row dataset.
MAX_SHUFFLED_ROWS = 80
_WIDE_ROW_BYTES = 200


def _count_shuffled_wide_rows(plan) -> int:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return _count_shuffled_wide_rows(plan.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return _count_shuffled_wide_rows(plan.plan())
    children = plan.children()
    child_row_count = sum(
        _count_shuffled_wide_rows(children.apply(i)) for i in range(children.size())
    )
    if (
        node_type == "ShuffleExchangeExec"
        and plan.schema().defaultSize() > _WIDE_ROW_BYTES
    ):
        return child_row_count + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_row_count


@pytest.fixture
def shuffled(spark, warehouse, monkeypatch):
    """Seed silver with the existing readings, then record how many wide rows each table write shuffles."""
    warehouse.silver.append(make_silver_df(spark, *EXISTING_ROWS))
    shuffle_counts = []
    original_write = Table.write_folders

    def write_with_shuffle_count(table, df, *partition):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_counts.append(_count_shuffled_wide_rows(execution.executedPlan()))
        return original_write(table, df, *partition)

    monkeypatch.setattr(Table, "write_folders", write_with_shuffle_count)
    monkeypatch.setattr(session, "BROADCAST_ROWS", 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield shuffle_counts
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_gold_refresh_does_not_shuffle_new_or_unchanged_facts(
    spark, warehouse, shuffled
):
    gold.build_gold(warehouse)
    silver.merge_readings(warehouse, make_silver_df(spark, *UPDATED_ROWS, *NEW_ROWS))
    shuffled.clear()
    refresh.refresh_gold(warehouse)
    assert 0 < sum(shuffled) < MAX_SHUFFLED_ROWS
    assert_df_equal(
        warehouse.facts.read(), gold.to_facts(make_silver_df(spark, *MERGED_ROWS))
    )
    assert_df_equal(warehouse.daily.read(), gold.daily_metrics(warehouse.facts.read()))


def test_workflow_loads_gold_without_reshuffling_payloads_on_every_write(
    spark, warehouse, shuffled
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    workflow.run_workflow(
        warehouse,
        session.checkpoint_eagerly(
            make_payloads_df(spark, *UPDATED_ROWS, *NEW_ROWS).repartition(
                num_partitions
            )
        ),
    )
    assert sum(shuffled) < len(NEW_ROWS)
    assert_df_equal(
        warehouse.daily.read(),
        gold.daily_metrics(gold.to_facts(make_silver_df(spark, *MERGED_ROWS))),
    )


def test_streaming_load_does_not_shuffle_silver_or_quarantined_rows(
    spark, warehouse, shuffled
):
    run_replays(
        LiveWarehouse(warehouse).load_silver,
        Replay(
            [
                make_bronze_df(spark, *NEW_ROWS, *INVALID_ROWS),
                make_bronze_df(spark, *UPDATED_ROWS),
            ]
        ),
    )
    assert sum(shuffled) < MAX_SHUFFLED_ROWS
    assert_df_equal(warehouse.silver.read(), make_silver_df(spark, *MERGED_ROWS))
    assert warehouse.quarantine.read().count() == len(INVALID_ROWS)


def test_audit_compares_only_fact_keys_with_duplicate_hashes(
    spark, warehouse, monkeypatch
):
    warehouse.facts.append(
        gold.to_facts(make_silver_df(spark, *EXISTING_ROWS, *UPDATED_ROWS))
    )
    monkeypatch.setattr(
        audit, "repeated_keys", repeated_keys_spy := Mock(wraps=audit.repeated_keys)
    )
    assert values(audit.audit_batch(warehouse, "b2"), "failed_records") == [
        0,
        len(UPDATED_ROWS),
    ]
    assert repeated_keys_spy.call_args.args[0].count() == 2 * len(UPDATED_ROWS)


def test_silver_load_does_not_shuffle_new_unchanged_or_invalid_readings(
    spark, warehouse, shuffled
):
    silver.load_silver(
        warehouse, make_bronze_df(spark, *UPDATED_ROWS, *NEW_ROWS, *INVALID_ROWS)
    )
    assert sum(shuffled) < MAX_SHUFFLED_ROWS
    assert_df_equal(warehouse.silver.read(), make_silver_df(spark, *MERGED_ROWS))
    assert warehouse.quarantine.read().count() == len(INVALID_ROWS)


def test_write_splits_large_input_across_tasks(spark, tmp_path):
    source_path = str(tmp_path / "source")
    table = Table(spark, str(tmp_path / "table"))
    large_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "rpad(string(id), 1000, 'x') AS text"
    )
    large_df.write.parquet(source_path, compression="none")
    low_parallelism_session = spark.newSession()
    low_parallelism_session.conf.set("spark.sql.files.minPartitionNum", "1")
    table.append(
        low_parallelism_session.read.parquet(source_path).selectExpr(
            "text", "spark_partition_id() AS task"
        ),
        gather=False,
    )
    assert values(table.read().groupBy("task").count(), "count") == [10_000] * 4


def test_change_feed_compares_only_readings_with_matching_keys(
    spark, warehouse, shuffled
):
    silver.merge_readings(
        warehouse,
        make_silver_df(spark, *UPDATED_ROWS, *NEW_ROWS, NEW_ROWS[0], EXISTING_ROWS[1]),
    )
    assert sum(shuffled) < MAX_SHUFFLED_ROWS
    change_counts_df = warehouse.changes.read().groupBy("change_type").count()
    assert values(change_counts_df, "*") == [
        ("insert", 200),
        ("update_postimage", 10),
        ("update_preimage", 10),
    ]


def test_applying_published_changes_does_not_shuffle_replaced_readings(
    spark, warehouse, shuffled
):
    silver.merge_readings(warehouse, make_silver_df(spark, *UPDATED_ROWS, *NEW_ROWS))
    _, apply_shuffle_count = shuffled
    assert apply_shuffle_count == 0
    assert_df_equal(warehouse.silver.read(), make_silver_df(spark, *MERGED_ROWS))


def test_batch_load_and_replay_do_not_shuffle_unrelated_readings(
    spark, warehouse, shuffled
):
    warehouse.bronze.append(make_bronze_df(spark, *EXISTING_ROWS, *UPDATED_ROWS))
    shuffled.clear()
    for _ in range(2):
        silver.load_batches(warehouse, make_df(spark, "batch_id string", ("b2",)))
    assert sum(shuffled) < MAX_SHUFFLED_ROWS
    assert_df_equal(
        warehouse.silver.read(),
        make_silver_df(spark, *MERGED_ROWS[: len(EXISTING_ROWS)]),
    )


@pytest.mark.parametrize(
    ("listed", "filtered"), [(3, True), (2, False)], ids=["few batches", "many batches"]
)
def test_batch_filter_is_pushed_down_to_bronze_scan_within_limit(
    spark, warehouse, monkeypatch, listed, filtered
):
    warehouse.bronze.append(
        make_bronze_df(
            spark, *EXISTING_ROWS, *UPDATED_ROWS, make_reading(batch_id=None)
        )
    )
    monkeypatch.setattr(silver, "LISTED_BATCHES", listed, raising=False)
    monkeypatch.setattr(silver, "load_silver", mock_load_silver := Mock())
    silver.load_batches(
        warehouse, make_df(spark, "batch_id string", (None,), ("unknown",), ("b2",))
    )
    loaded_df = mock_load_silver.call_args.args[1]
    assert ("In(batch_id, [" in get_explain_plan(loaded_df)) == filtered
    assert values(loaded_df, "batch_id") == ["b2"] * len(UPDATED_ROWS)
    silver.load_batches(warehouse, make_df(spark, "batch_id string"))
    assert mock_load_silver.call_args.args[1].isEmpty()


def test_compaction_does_not_shuffle(spark, warehouse, shuffled):
    warehouse.silver.append(make_silver_df(spark, *NEW_ROWS))
    shuffled.clear()
    compact(warehouse.silver)
    assert sum(shuffled) == 0
    assert count_files(warehouse.silver, warehouse.silver.manifest().paths) == 3
    assert_df_equal(
        warehouse.silver.read(), make_silver_df(spark, *EXISTING_ROWS, *NEW_ROWS)
    )
