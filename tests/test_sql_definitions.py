"""Tests that each query with a SQL definition matches the result of running that SQL in DuckDB."""

import inspect
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from skyledger.definitions import load_sql_definition
from skyledger.plans import queries as plans
from skyledger.reports import queries as reports
from skyledger.streaming import queries as streaming
from tests.compare import assert_df_equal, run_sql


def _find_queries_with_sql(module) -> list[tuple]:
    sql_dir = Path(module.__file__).parent / "sql"
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        (query, name) for name, query in functions if (sql_dir / f"{name}.sql").exists()
    ]


QUERIES_WITH_SQL = [
    *_find_queries_with_sql(plans),
    *_find_queries_with_sql(reports),
    *_find_queries_with_sql(streaming),
    (streaming.stream_bronze_to_silver, "newest_of_silver_and_bronze"),
    (streaming.stream_daily_metrics, "daily_metrics"),
]
TIMESTAMPED_QUERIES = [
    (plans.poll_current_to_bronze, "polled_readings", "ingestion_timestamp"),
    (plans.audit_latest_batch, "audit_of_newest_batch", "execution_timestamp"),
    (plans.quality_results_by_batch, "checks_of_stored_batches", "execution_timestamp"),
]


@pytest.mark.parametrize(
    ("query", "definition"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_sql_definition(spark, data_dir, query, definition):
    expected = run_sql(data_dir, load_sql_definition(definition))
    assert expected.num_rows > 0
    assert_df_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "definition", "stamp"),
    TIMESTAMPED_QUERIES,
    ids=[case[0].__name__ for case in TIMESTAMPED_QUERIES],
)
def test_query_matches_sql_definition_and_adds_run_timestamp(
    spark, data_dir, query, definition, stamp
):
    start_time = datetime.now(UTC)
    result = query(spark, data_dir).toArrow()
    assert_df_equal(
        result.drop_columns(stamp), run_sql(data_dir, load_sql_definition(definition))
    )
    (run_timestamp,) = set(result[stamp].to_pylist())
    assert start_time <= run_timestamp <= datetime.now(UTC)


def test_facts_are_partitioned_by_date_at_smallest_scale_factor(spark, data_root):
    files = plans.upsert_fact(spark, str(data_root / "sf0.001")).inputFiles()
    assert files and all("__part=2024-" in unquote(file) for file in files)


def test_planned_requests_match_sql_definition_and_have_unique_ids(spark, data_dir):
    requests = plans.plan_polls(spark, data_dir).toArrow()
    assert_df_equal(
        requests.drop_columns("request_id"),
        run_sql(data_dir, load_sql_definition("planned_calls")),
    )
    assert len(requests["request_id"].unique()) == requests.num_rows
