"""A table format built on immutable Parquet directories and versioned manifests.

Overwriting Parquet in place loses data if the job fails midway. Instead, every write is a regular
Spark write to a new directory, committed by a small JSON manifest that lists the active paths.
Readers see the previous snapshot until the manifest is written. Assumes a single writer per table.

Only the latest manifest is read. Each gets a new name, since few storage systems can replace a file atomically.

    <table>/data/<write id>/__part=2024-04-08/*.parquet
    <table>/manifests/0000000007.json
"""

import json
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from skyledger.session import PARQUET_CODEC, write_settings
from skyledger.sources.files import Folder

PARTITION_COLUMN = "__part"
# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A task buffers one row group for each partition it is writing to.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

# Partition values as they appear in directory names. None selects all partitions.
Partitions = Collection[str] | None
# Maps each feed name to the last offset included in a write.
FeedOffsets = Mapping[str, int] | None


def is_own(path: str) -> bool:
    """Return whether a path is managed by the table, rather than an external path added by ``start_from``."""
    return path.startswith("data/")


def write_of(path: str) -> str:
    """Return the root path of the write that produced a managed path, such as ``data/<write id>``."""
    return "/".join(path.split("/")[:2])


def partition_of(path: str) -> str | None:
    """Return the partition value of a path, or None if it may contain rows from any partition."""
    return (
        (path.partition(f"/{PARTITION_COLUMN}=")[2].partition("/")[0] or None)
        if is_own(path)
        else None
    )


def partition_name(value: Column) -> Column:
    """Format a partition value as it appears in directory names."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: the schema, active paths, committed feed offsets, and when replaced paths were retired.

    Each path is a directory, or a large file left in place when the rest of its directory was compacted.
    """

    version: int
    columns: dict
    paths: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    retired: dict[str, float] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return f"manifests/{self.version:010d}.json"

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def has_applied(self, progress: FeedOffsets) -> bool:
        """Return whether an earlier commit already reached any of the given feed offsets."""
        return any(
            self.progress.get(feed, -1) >= offset
            for feed, offset in (progress or {}).items()
        )

    def holding(self, partitions: Partitions) -> list[str]:
        """Return the paths that may contain rows from the given partitions."""
        if partitions is None:
            return self.paths
        target_partitions = {None, *partitions} if partitions else ()
        return [path for path in self.paths if partition_of(path) in target_partitions]


def merge_schema(stored: DataType, added: DataType, field_path: str = "") -> DataType:
    """Merge new fields, including nested ones, into the stored type. Raises ``TypeError`` on a type change."""
    if isinstance(stored, StructType) and isinstance(added, StructType):
        field_types = {column.name: column.dataType for column in stored}
        for column in added:
            existing_type = field_types.get(column.name, column.dataType)
            field_types[column.name] = merge_schema(
                existing_type, column.dataType, f"{field_path}.{column.name}"
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )
    if isinstance(stored, ArrayType) and isinstance(added, ArrayType):
        return ArrayType(
            merge_schema(stored.elementType, added.elementType, f"{field_path}[]")
        )
    if stored != added:
        raise TypeError(
            f"{field_path[1:]} is {stored.simpleString()} and cannot take {added.simpleString()}"
        )
    return stored


class Table:
    """A manifest-backed Parquet table. It reads as empty until its first write creates it.

    ``schema_ddl`` is the initial schema. ``partition_by`` is the partition expression, usually a date,
    which limits rewrites to the affected partitions. It must evaluate to a date or an integer, and
    must have the same value for rows that need to be matched with each other.

    A write that passes feed offsets as ``progress``, such as ``{"payloads": 7}``, is skipped if the
    table has already reached that offset. This makes replayed micro-batches idempotent.

    With ``gather``, a write shuffles its rows to produce few files per partition. Without it, each task
    writes one file per partition it encounters, which suits data read directly from files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str = "",
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.name = path.rstrip("/").rpartition("/")[2]
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.on_publish: Callable[[Table], None] | None = None
        self._declared = schema_ddl or "struct<>"
        self._writes: set[str] = set()

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty version 0 manifest before the first write."""
        file_name = self.folder.last_child("manifests", "*.json")
        if file_name is None:
            return Manifest(0, StructType.fromDDL(self._declared).jsonValue())
        return Manifest(**json.loads(self.folder.read_text(file_name)))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.manifest().version > 0

    def schema(self) -> StructType:
        """Return the current schema, which covers all stored rows."""
        return self.manifest().schema

    def locate(self, paths: Sequence[str]) -> list[str]:
        """Resolve paths listed in a manifest to fully qualified paths."""
        return [
            f"{self.folder.path}/{path}" if is_own(path) else path for path in paths
        ]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read a snapshot of all rows, or at least those in ``partitions``. Later writes do not affect the result."""
        manifest = self.manifest()
        return self.read_paths(manifest, manifest.holding(partitions))

    def read_paths(self, manifest: Manifest, paths: Sequence[str]) -> DataFrame:
        """Read the given paths using the manifest's schema."""
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
            return self.spark.createDataFrame([], manifest.schema).limit(0)
        return self.spark.read.schema(manifest.schema).parquet(*self.locate(paths))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in ``df``, or None if partition pruning is not possible."""
        if self.partition_by is None or not any(
            map(partition_of, self.manifest().paths)
        ):
            return None
        values_df = df.select(self.partition_by.alias("value")).distinct()
        return {
            value or NULL_PARTITION
            for (value,) in values_df.select(values_df.value.cast("string")).collect()
        }

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty table if it does not exist, using ``schema`` or else the declared schema."""
        manifest = self.manifest()
        if manifest.version == 0:
            self.publish(manifest, schema or manifest.schema)

    def start_from(self, path: str, schema: StructType | None = None) -> None:
        """Create the table as a shallow clone of a Parquet file or directory. The source is never modified."""
        manifest = self.manifest()
        source = Folder(self.spark, path)
        if manifest.version:
            raise FileExistsError(f"{self.name} already exists")
        if source.children(".", "*=*"):
            raise ValueError(
                f"{path} keeps values in folder names, which its files lack; append its rows instead"
            )
        schema = merge_schema(
            manifest.schema, schema or self.spark.read.parquet(path).schema
        )
        self.publish(manifest, schema, added=[source.path])

    def append(
        self, df: DataFrame, progress: FeedOffsets = None, *, gather: bool = True
    ) -> None:
        """Append rows with schema evolution. New fields are null for existing rows."""
        manifest = self.manifest()
        if not manifest.has_applied(progress):
            self.publish(
                manifest,
                merge_schema(manifest.schema, df.schema),
                self._write(df, gather),
                progress=progress,
            )

    def replace(
        self, df: DataFrame, progress: FeedOffsets = None, *, gather: bool = True
    ) -> None:
        """Overwrite all rows and the schema. ``progress`` is recorded but never causes the write to be skipped."""
        manifest = self.manifest()
        self.publish(
            manifest, df.schema, self._write(df, gather), manifest.paths, progress
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        progress: FeedOffsets = None,
        *,
        gather: bool = True,
    ) -> None:
        """Apply ``transform`` to ``read(partitions)`` and replace those rows, leaving other paths unchanged."""
        manifest = self.manifest()
        if not manifest.has_applied(progress):
            paths = manifest.holding(partitions)
            df = transform(self.read_paths(manifest, paths))
            self.publish(
                manifest,
                merge_schema(manifest.schema, df.schema),
                self._write(df, gather),
                paths,
                progress,
            )

    def _write(self, df: DataFrame, gather: bool) -> list[str]:
        if self.partition_by is None:
            return self.write_folders(df)
        # Rebalancing produces few files per partition while still splitting skewed partitions across tasks.
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.partition_by)
        return self.write_folders(
            partitioned_df.hint("rebalance", PARTITION_COLUMN)
            if gather
            else partitioned_df
        )

    def write_folders(self, df: DataFrame, partition: str | None = None) -> list[str]:
        """Write ``df`` to new directories, one per partition, and return their paths for ``publish`` to commit.

        If ``df`` has no partition column, all rows go to one directory, which is assigned to ``partition`` if given.
        """
        write_dir = f"data/{uuid.uuid4().hex}"
        writer = df.write.option("compression", PARQUET_CODEC)
        with write_settings(df.sparkSession):
            if PARTITION_COLUMN in df.columns:
                writer = writer.option(
                    "parquet.block.size", _ROW_GROUP_BYTES
                ).partitionBy(PARTITION_COLUMN)
                writer.parquet(f"{self.folder.path}/{write_dir}")
                output_dirs = self.folder.children(write_dir, f"{PARTITION_COLUMN}=*")
            else:
                output_dirs = [
                    (
                        f"{write_dir}/{PARTITION_COLUMN}={partition}"
                        if partition
                        else write_dir
                    )
                ]
                writer.parquet(*self.locate(output_dirs))
        self._writes.add(write_dir)
        return output_dirs

    def publish(
        self,
        after: Manifest,
        schema: StructType,
        added: Sequence[str] = (),
        replaced: Sequence[str] = (),
        progress: FeedOffsets = None,
    ) -> None:
        """Atomically commit a new version on top of ``after``. Fails if another write has committed since."""
        self._store(
            Manifest(
                version=after.version + 1,
                columns=schema.jsonValue(),
                paths=sorted(set(after.paths).difference(replaced).union(added)),
                progress=after.progress | dict(progress or {}),
                retired=after.retired
                | dict.fromkeys(filter(is_own, replaced), time.time()),
            )
        )
        if self.on_publish:
            self.on_publish(self)

    def mark(self, progress: FeedOffsets) -> None:
        """Commit feed offsets without changing any data."""
        manifest = self.manifest()
        self.publish(manifest, manifest.schema, progress=progress)

    def forget(self, deleted_paths: Collection[str]) -> None:
        """Remove deleted paths from the manifest's retired entries."""
        manifest = self.manifest()
        retired = {
            path: retired_at
            for path, retired_at in manifest.retired.items()
            if path not in deleted_paths
        }
        if retired != manifest.retired:
            self._store(
                replace(manifest, version=manifest.version + 1, retired=retired)
            )

    def _store(self, manifest: Manifest) -> None:
        self.folder.write_new_text(manifest.file_name, json.dumps(asdict(manifest)))
        self._writes.add(manifest.file_name)

    def wrote(self, path: str) -> bool:
        """Return whether this instance wrote the path and is therefore allowed to delete it."""
        return write_of(path) in self._writes
