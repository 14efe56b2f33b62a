"""Table maintenance: small-file compaction and expiry of unused files."""

import time
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_HOUR
from skyledger.session import run_concurrently
from skyledger.sources.table import PARTITION_COLUMN, Manifest, Table, is_own, write_of

TARGET_FILE_BYTES = 128 * 1024 * 1024
RETENTION_HOURS = 168
# Skip files at or above this fraction of the target size, so compaction does not rewrite its own output.
_LARGE_FILE_RATIO = 0.75


def _list_data_files(table: Table, paths: Sequence[str]) -> DataFrame:
    """Return the path and size of each data file without reading its contents."""
    files_df = table.spark.read.load(
        table.locate(paths), "binaryFile", recursiveFileLookup=True
    )
    return files_df.select("path", "length")


def count_files(table: Table, paths: Sequence[str]) -> int:
    """Count the data files at the given table paths."""
    return _list_data_files(table, paths).count() if paths else 0


class _CompactionPlan(NamedTuple):
    """A partition's small files, the output file count, and the large files to retain in the same directories."""

    small: list[str]
    files: int
    spared: list[str]


def _plan_compaction(
    table: Table, manifest: Manifest, target_bytes: int
) -> dict[str | None, _CompactionPlan]:
    """Return a plan for each partition whose file count can be reduced. External files count as one partition."""
    relative_path = F.replace("path", F.lit(f"{table.folder.path}/"))
    is_small = F.col("length") < _LARGE_FILE_RATIO * target_bytes
    directories_df = (
        _list_data_files(table, manifest.paths)
        .groupBy(F.regexp_replace(relative_path, "/[^/]*$", "").alias("folder"))
        .agg(
            F.collect_list(F.when(is_small, relative_path)).alias("small"),
            F.collect_list(F.when(~is_small, relative_path)).alias("spared"),
            F.sum(F.when(is_small, F.col("length"))).alias("bytes"),
        )
    )
    partitions_df = (
        directories_df.filter(F.isnotnull("bytes"))
        .groupBy(F.regexp_extract("folder", f"^data/\\w+/{PARTITION_COLUMN}=(.*)", 1))
        .agg(
            F.flatten(F.collect_list("small")).alias("small"),
            F.greatest(
                F.round(F.sum("bytes") / target_bytes).cast("int"), F.lit(1)
            ).alias("files"),
            F.flatten(F.collect_list("spared")),
        )
        .filter(F.col("files") < F.size("small"))
    )
    return {
        partition or None: _CompactionPlan(*plan_fields)
        for partition, *plan_fields in partitions_df.collect()
    }


def _compact_partition(
    table: Table, manifest: Manifest, partition: str | None, rewrite: _CompactionPlan
) -> list[str]:
    """Coalesce a partition's small files into a new directory, using one task per output file and no shuffle."""
    return table.write_folders(
        table.read_paths(manifest, rewrite.small).coalesce(rewrite.files), partition
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small files to roughly the target size wherever that reduces a partition's file count.

    Large files stay in place. Small external files are copied into the table directory without modifying the
    source. The commit is atomic, so an interruption at any point cannot lose or duplicate rows.
    Replaced files stay on disk until the retention period has passed; see ``expire``.
    """
    manifest = table.manifest()
    plans = _plan_compaction(table, manifest, target_bytes) if manifest.paths else {}
    if not plans:
        return
    small_files = {file for plan in plans.values() for file in plan.small}
    replaced_paths = (small_files | set(map(dirname, small_files))).intersection(
        manifest.paths
    )
    added_paths = [file for plan in plans.values() for file in plan.spared]
    jobs = (
        partial(_compact_partition, table, manifest, *partition_plan)
        for partition_plan in plans.items()
    )
    for output_dirs in run_concurrently(
        table.spark, *jobs, at_most=table.spark.sparkContext.defaultParallelism
    ):
        added_paths += output_dirs
    table.publish(manifest, manifest.schema, added_paths, sorted(replaced_paths))


class ExpiryResult(NamedTuple):
    """The number of data files ``expire`` deleted, and the expired paths left for their owner to delete."""

    deleted_files: int
    safe_to_delete: list[str]


def _find_retired_paths(
    table: Table, manifest: Manifest, cutoff: float
) -> dict[str, list[str]]:
    """Map each path retired before ``cutoff`` (a Unix timestamp) to what remains on disk, excluding active files."""
    active_by_dir = defaultdict(set)
    for path in manifest.paths:
        active_by_dir[dirname(path)].add(path)

    def list_unused(path: str) -> list[str]:
        if path in active_by_dir:
            return [
                file
                for file in table.folder.children(path, "*.parquet")
                if file not in active_by_dir[path]
            ]
        return [path] if table.folder.exists(path) else []

    # A retired directory is deferred while any file that compaction left in it is within its own retention period.
    deferred_dirs = {
        dirname(path) for path, ts in manifest.retired.items() if ts >= cutoff
    }
    return {
        path: list_unused(path)
        for path, ts in manifest.retired.items()
        if ts < cutoff and path not in deferred_dirs
    }


def _find_orphaned_paths(table: Table, manifest: Manifest, cutoff: float) -> list[str]:
    """Return uncommitted writes and superseded manifests that were last modified before ``cutoff``."""
    referenced_paths = {
        manifest.file_name,
        *map(write_of, [*manifest.paths, *manifest.retired]),
    }
    old_paths = (
        path
        for subdir in ("data", "manifests")
        for path in table.folder.children(subdir, changed_before=cutoff)
    )
    return [path for path in old_paths if path not in referenced_paths]


def expire(
    table: Table, retention_hours: float = RETENTION_HOURS, as_of: float | None = None
) -> ExpiryResult:
    """Expire paths that were unused for the entire retention period before ``as_of`` (a Unix timestamp).

    The library only deletes what it wrote in the same run, so expired paths written by this ``Table``
    instance are deleted and the rest are reported. The retention period must exceed the longest job's runtime.
    """
    manifest = table.manifest()
    cutoff = (
        time.time() if as_of is None else as_of
    ) - retention_hours * SECONDS_PER_HOUR
    retired = _find_retired_paths(table, manifest, cutoff)
    candidates = {
        *(path for paths in retired.values() for path in paths),
        *_find_orphaned_paths(table, manifest, cutoff),
    }
    expired_paths = sorted(
        path for path in candidates if dirname(path) not in candidates
    )
    deletable_paths = [path for path in expired_paths if table.wrote(path)]
    num_deleted = count_files(table, list(filter(is_own, deletable_paths)))
    for path in deletable_paths:
        table.folder.remove(path)
    if purged_paths := {
        path
        for path, unused_paths in retired.items()
        if all(map(table.wrote, unused_paths))
    }:
        table.forget(purged_paths)
    return ExpiryResult(
        num_deleted,
        [
            f"{table.folder.path}/{path}"
            for path in expired_paths
            if not table.wrote(path)
        ],
    )
