"""Tests for table storage: atomic writes, partitioning, compaction and file retention."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources.table import Table, partition_of
from skyledger.sources.upkeep import compact, count_files, expire
from tests.builders import HOUR, make_df
from tests.compare import values

SCHEMA = "day bigint, text string"
ROWS = [(None, "d"), (1, "007"), (1, "007"), (2, "b")]


@pytest.fixture(params=[None, "day"], ids=["whole", "partitioned"])
def table(spark, tmp_path, request) -> Table:
    return Table(
        spark,
        str(tmp_path / "my tables" / "t"),
        SCHEMA,
        request.param and F.col(request.param),
    )


def _append_small_files(table: Table, num_appends: int = 3) -> None:
    for _ in range(num_appends):
        table.append(make_df(table.spark, SCHEMA, *ROWS))


def _hours_from_now(hours: float) -> float:
    return time.time() + hours * HOUR


def test_missing_or_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("day", "bigint"), ("text", "string")]
    table.create()
    table.create()
    assert table.manifest().version == 1
    assert table.read().isEmpty()


def test_replace_overwrites_rows_and_schema_and_keeps_earlier_snapshot_readable(
    spark, table
):
    _append_small_files(table, 1)
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("day + 1 AS day", "length(text) AS size"))
    assert values(table.read(), "*") == [(None, 1), (2, 3), (2, 3), (3, 1)]
    assert values(snapshot_df, "*") == ROWS


def test_append_adds_columns_but_rejects_type_changes(spark, table):
    table.append(make_df(spark, SCHEMA, (1, "a")))
    table.append(make_df(spark, "day bigint, extra int", (2, 9)))
    assert values(table.read(), "*") == [(1, "a", None), (2, None, 9)]
    with pytest.raises(TypeError, match="text is string"):
        table.append(make_df(spark, "day bigint, text int", (3, 3)))


def test_failed_write_leaves_table_unchanged(table):
    _append_small_files(table, 1)
    with pytest.raises(PySparkException):
        table.rewrite(lambda df: df.filter("assert_true(day = 1) IS NULL"))
    assert values(table.read(), "*") == ROWS


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, table):
    def simulate_concurrent_append(df):
        table.append(make_df(spark, SCHEMA, (5, "first")))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(simulate_concurrent_append)
    assert values(table.read(), "text") == ["first"]


def test_append_is_idempotent_per_step(spark, table):
    for step in (0, 0, 1, 0):
        table.append(make_df(spark, SCHEMA, (step, "x")), {"feed": step})
    assert values(table.read(), "day") == [0, 1]


def test_rewrite_changes_only_selected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, F.col("day"))
    _append_small_files(table, 1)
    paths_before = table.manifest().paths
    partitions = table.partitions_of(
        make_df(spark, SCHEMA, (None, ""), (2, ""), (9, ""))
    )
    table.rewrite(
        lambda df: df.filter("day = 2").selectExpr("day", "upper(text) AS text"),
        partitions,
    )
    assert values(table.read(), "*") == [(1, "007"), (1, "007"), (2, "B")]
    assert [
        partition_of(path) for path in table.manifest().paths if path in paths_before
    ] == ["1"]


def test_external_source_files_are_never_modified(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    make_df(spark, SCHEMA, *ROWS).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    table.start_from(str(source_dir))
    table.append(make_df(spark, SCHEMA, (1, "late")))
    table.rewrite(
        lambda df: df.filter("text <> 'b'"),
        table.partitions_of(make_df(spark, SCHEMA, (2, ""))),
    )
    compact(table)
    assert expire(table, as_of=_hours_from_now(1000)).safe_to_delete == []
    assert values(table.read(), "text") == ["007", "007", "d", "late"]
    assert sorted(source_dir.iterdir()) == source_files


def test_compaction_reduces_file_count_preserves_rows_and_is_idempotent(table):
    _append_small_files(table)
    compact(table)
    compacted_manifest = table.manifest()
    assert count_files(table, compacted_manifest.paths) == (
        1 if table.partition_by is None else 3
    )
    assert values(table.read(), "*") == [row for row in ROWS for _ in range(3)]
    compact(table)
    assert table.manifest() == compacted_manifest


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    df = spark.range(0, 2000, 1, 1).selectExpr("1L AS day", "md5(string(id)) AS text")
    for _ in range(8):
        table.append(df)
    compact(table, target_bytes=table.folder.size() // 3)
    assert 1 < count_files(table, table.manifest().paths) <= 4
    assert table.read().count() == 16_000


def _make_hashes_df(spark, num_rows: int, num_partitions: int):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "1L AS day", "md5(string(id)) AS text"
    )


def test_small_files_are_compacted_and_expired_while_large_sibling_file_is_retained(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "t"), SCHEMA)
    table.append(_make_hashes_df(spark, 8000, 1).union(_make_hashes_df(spark, 7, 7)))
    large_file = max(tmp_path.rglob("*.parquet"), key=lambda file: file.stat().st_size)
    compact(table, target_bytes=large_file.stat().st_size)
    assert count_files(table, table.manifest().paths) == 2
    assert [expire(table, as_of=_hours_from_now(hours)) for hours in (167, 169)] == [
        (0, []),
        (7, []),
    ]
    assert large_file.exists() and table.read().count() == 8007

    table.replace(_make_hashes_df(spark, 1, 1))
    assert expire(table, as_of=_hours_from_now(169)) == (2, [])
    assert len(list(tmp_path.rglob("*.parquet"))) == 1 and not table.manifest().retired


def test_small_external_source_files_are_compacted_into_table_directory(
    spark, table, tmp_path
):
    _make_hashes_df(spark, 160, 16).write.parquet(str(tmp_path / "source"))
    table.start_from(str(tmp_path / "source"))
    compact(table)
    assert expire(table, as_of=_hours_from_now(169)) == (0, [])
    assert (count_files(table, table.manifest().paths), table.read().count()) == (
        1,
        160,
    )
    assert len(list((tmp_path / "source").glob("*.parquet"))) == 16


def test_hive_partitioned_source_is_rejected(spark, table, tmp_path):
    _make_hashes_df(spark, 1, 1).write.partitionBy("day").parquet(
        str(tmp_path / "source")
    )
    with pytest.raises(ValueError, match="folder names"):
        table.start_from(str(tmp_path / "source"))


def test_old_manifests_expire_and_only_latest_is_required(table):
    _append_small_files(table)
    expire(table, as_of=_hours_from_now(169))
    assert table.folder.children("manifests", "*.json") == [table.manifest().file_name]
    compact(table)
    assert expire(table, as_of=_hours_from_now(169)).deleted_files > 0
    assert table.read().count() == 12


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    _append_small_files(table, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table.folder, "move", raise_interrupted)
        compact(table)
    assert table.read().count() == 8
    compact(table)
    assert table.read().count() == 8


def test_replaced_files_expire_after_168_hours_and_live_files_never_expire(table):
    _append_small_files(table, 2)
    replaced_paths = table.manifest().paths
    file_count = count_files(table, replaced_paths)
    assert expire(table, as_of=_hours_from_now(1000)) == (0, [])
    compact(table)
    assert expire(table, as_of=_hours_from_now(167)) == (0, [])
    assert expire(table, as_of=_hours_from_now(169)) == (file_count, [])
    assert not any(map(table.folder.exists, replaced_paths))
    assert expire(table, as_of=_hours_from_now(1000)) == (0, [])
    assert table.read().count() == 8


def test_retention_starts_at_replacement_regardless_of_file_age(table):
    _append_small_files(table, 2)
    for path in Path(table.folder.path.removeprefix("file:")).rglob("*"):
        os.utime(path, (_hours_from_now(-5000), _hours_from_now(-5000)))
    compact(table)
    assert expire(table, as_of=_hours_from_now(167)) == (0, [])
    assert expire(table, as_of=_hours_from_now(169)).deleted_files > 0


def test_uncommitted_write_and_replaced_partition_expire_without_affecting_other_partitions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, F.col("day"))
    _append_small_files(table, 1)
    table.rewrite(lambda df: df, {"2"})
    table.write_folders(table.read().coalesce(1))
    assert expire(table, as_of=_hours_from_now(167)) == (0, [])
    assert expire(table, as_of=_hours_from_now(169)) == (2, [])
    assert values(table.read(), "*") == ROWS


def test_directories_from_previous_run_are_reported_but_not_deleted(spark, table):
    _append_small_files(table, 2)
    replaced_paths = table.manifest().paths
    reopened_table = Table(spark, table.folder.path, SCHEMA, table.partition_by)
    compact(reopened_table)
    deleted_count, reported_paths = expire(reopened_table, as_of=_hours_from_now(169))
    assert (deleted_count, [path for path in reported_paths if "/data/" in path]) == (
        0,
        table.locate(replaced_paths),
    )
    assert all(Path(path.removeprefix("file:")).exists() for path in reported_paths)
