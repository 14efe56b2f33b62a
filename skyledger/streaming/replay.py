"""Replay stored tables through a streaming job, for backfills or for testing before deployment."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from skyledger.session import run_concurrently, make_scratch_path
from skyledger.sources.files import Folder


def watch_folder(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a directory and its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split rows by timestamp into two or more batches of roughly equal size. Null timestamps go in the first batch."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundary_micros,) = df.agg(
        F.percentile_approx(F.unix_micros(arrival_column), quantiles, 100)
    ).first()
    boundaries = [
        F.timestamp_micros(F.lit(micros))
        for micros in boundary_micros or [0] * len(quantiles)
    ]
    arrival = F.col(arrival_column)
    middle_ranges = (
        (arrival > start) & (arrival <= end) for start, end in pairwise(boundaries)
    )
    return [
        df.filter(in_range)
        for in_range in (
            arrival.isNull() | (arrival <= boundaries[0]),
            *middle_ranges,
            arrival > boundaries[-1],
        )
    ]


class Replay:
    """Stages batches as Parquet files and moves them one at a time into the source directory of ``stream``."""

    def __init__(self, batches: Sequence[DataFrame]):
        spark = batches[0].sparkSession
        self._folder = Folder(spark, make_scratch_path(spark, "replay"))
        self._waiting = list(range(len(batches)))
        staging_path = f"{self._folder.path}/staged"
        run_concurrently(
            spark,
            *(
                partial(batch_df.write.parquet, f"{staging_path}/{i}")
                for i, batch_df in enumerate(batches)
            ),
        )
        self._folder.make("landed")
        self.stream = watch_folder(
            spark, f"{self._folder.path}/landed", batches[0].schema
        )

    def land_next(self) -> bool:
        """Move the next staged batch into the source directory. Return False if none remain."""
        if not self._waiting:
            return False
        batch_index = self._waiting.pop(0)
        self._folder.move(f"staged/{batch_index}", f"landed/{batch_index}")
        return True


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_replays(job: Callable[..., DataStreamWriter], *replays: Replay) -> None:
    """Feed the replays to a job one batch at a time, restarting the job between batches."""
    writer = job(*(replay.stream for replay in replays))
    while any([replay.land_next() for replay in replays]):
        run_available_now(writer)
