"""Spark session configuration, checkpointing helpers, and concurrent job execution."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended Spark settings. They do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle partitions of this size produce Parquet files close to the compaction target size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Unlike the default encoding, this one has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run of the workflow generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders would force a stream to recompile its generated code on every restart.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which wide aggregations would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings applied to any session during table writes. These do not affect results either.
WRITE_SETTINGS = {
    # A task only falls back to sorting, and possibly spilling, when it writes to more partitions than this.
    "spark.sql.maxConcurrentOutputFileWriters": "48",
    # Observations are over ten times larger in memory than on disk. Splits of this size sort without spilling,
    # and keep all cores busy even when the rows being loaded are clustered in the input files.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Validating and joining full observation rows in one stage also exceeds the JIT method size limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

BROADCAST_ROWS = 100_000
PARQUET_CODEC = "zstd"

_writes_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A streaming query keeps the count from its first run."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, str(number))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


@contextmanager
def write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS``, restoring the original values when the session's last concurrent write ends."""
    with _writes_lock:
        if not _running_writes[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in WRITE_SETTINGS
            }
            _configure(spark, WRITE_SETTINGS)
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                _configure(spark, _original_settings.pop(spark))


def _configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may fall back on a temporary folder, which no other machine could read.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_eagerly``, but use Parquet, which is far smaller for wide rows and allows column pruning."""
    path = make_scratch_path(df.sparkSession, "staged")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``BROADCAST_ROWS`` rows."""
    df = checkpoint_eagerly(df)
    return df.hint("broadcast") if df.count() <= BROADCAST_ROWS else df


def repartition_across_cores(stored: DataFrame) -> DataFrame:
    """Repartition a small stored input across all cores before per-row work that costs far more than a shuffle.

    Small inputs are often one Parquet row group or checkpoint file, read by a single task. Large inputs are unchanged.
    """
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return (
        stored.repartition(num_cores)
        if stored.rdd.getNumPartitions() <= num_cores
        else stored
    )


def run_concurrently(
    spark: SparkSession, *jobs: Callable, at_most: int | None = None
) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(at_most or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
