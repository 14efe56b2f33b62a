"""Sharding by minimax contiguous partitioning, using only built-in Spark functions.

Groups of rows that must share a shard are assigned consecutive offset ranges. A binary search finds the minimum
capacity at which a greedy pass covers all offsets with the given number of shards. A greedy pass needs only the group
boundaries next to its cuts, so those are fetched from Spark on demand and the rest are never collected.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.ordering import with_exclusive_prefix_sums
from skyledger.llm.tables import (
    KEY_COLUMNS,
    array_literal,
    content_hash,
    with_row_key,
    explode_copies,
    staged,
    unwrap_rows,
)
from skyledger.llm.text import null_to_empty

# Per-record overhead in bytes, added to the text size.
RECORD_OVERHEAD = 16
PROBES_PER_CUT = 512

OffsetWindow = tuple[int, int]


class Boundaries:
    """Lazily fetched boundaries of contiguous groups whose [``start``, ``end``) ranges cover 0 to ``total_size``.

    The groups fetched so far give two bounds on each cut. The lower bound treats every unfetched range as a single
    group, and the upper bound assumes it can be split anywhere. While the bounds differ, a Spark job fetches the
    groups containing ``num_probes`` evenly spaced offsets in the window between them.
    """

    def __init__(
        self, groups_df: DataFrame, total_size: int, num_probes: int = PROBES_PER_CUT
    ):
        self._groups = groups_df
        self._total = total_size
        self._probes = num_probes
        self._end_of: dict[int, int] = {}
        self._known = [0, total_size]

    def mirrored(self) -> "Boundaries":
        """Return boundaries for the same groups, with offsets measured from the end."""
        start = self._total - F.col("end")
        end = self._total - F.col("start")
        return Boundaries(
            self._groups.select(start.alias("start"), end.alias("end")),
            self._total,
            self._probes,
        )

    def fit(self, capacity: int, num_shards: int) -> bool:
        """Return whether all groups fit in ``num_shards`` greedily filled shards of the given capacity."""
        while True:
            windows = self._windows(capacity, [self._total] * num_shards)
            min_end, max_end = windows[-1]
            if min_end == self._total or max_end < self._total:
                return min_end == self._total
            self._look_up(windows)

    def greedy_ends(self, capacity: int, end_limits: Sequence[int]) -> list[int]:
        """Return each shard's end offset when filled greedily up to ``capacity`` without exceeding its end limit."""
        while True:
            windows = self._windows(capacity, end_limits)
            if all(low == high for low, high in windows):
                return [low for low, _ in windows]
            self._look_up(windows)

    def _windows(self, capacity: int, end_limits: Sequence[int]) -> list[OffsetWindow]:
        def compute_ends(find_cut: Callable[[int], int]) -> list[int]:
            return list(
                accumulate(
                    end_limits,
                    lambda end, limit: find_cut(min(end + capacity, limit)),
                    initial=0,
                )
            )[1:]

        return list(
            zip(compute_ends(self._earliest_cut), compute_ends(self._latest_cut))
        )

    def _earliest_cut(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]

    def _latest_cut(self, offset: int) -> int:
        boundary = self._earliest_cut(offset)
        return boundary if boundary in self._end_of else offset

    def _look_up(self, windows: list[OffsetWindow]) -> None:
        start, end, low, high = (
            F.col(name) for name in ("start", "end", "low", "high")
        )
        step = F.expr(f"(high - low) div {self._probes} + 1")
        contains_probe = F.pmod(high - start, step) < end - start
        candidates_df = _join_offset_windows(
            self._groups,
            [window for window in windows if window[0] < window[1]],
            self._total,
        )
        self._end_of.update(
            candidates_df.filter((start <= high) & (end > low) & contains_probe)
            .select(start, end)
            .collect()
        )
        self._known = sorted({0, self._total, *self._end_of, *self._end_of.values()})


def _join_offset_windows(
    groups_df: DataFrame, windows: list[OffsetWindow], total_size: int
) -> DataFrame:
    """Join groups to the indexed [``low``, ``high``] windows that overlap the same coarse offset bin."""

    def explode_bins(start_col: str, end_col: str) -> Column:
        bin_width = total_size // len(windows) + 1
        return F.explode(
            F.sequence(
                F.expr(f"{start_col} div {bin_width}"),
                F.expr(f"{end_col} div {bin_width}"),
            )
        )

    window_rows = [
        {"window": index, "low": low, "high": high}
        for index, (low, high) in enumerate(windows)
    ]
    windows_df = groups_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            array_literal(
                window_rows, "array<struct<window: int, low: bigint, high: bigint>>"
            )
        )
    )
    binned_windows_df = F.broadcast(
        windows_df.withColumn("cell", explode_bins("low", "high"))
    )
    return (
        groups_df.withColumn("cell", explode_bins("start", "end"))
        .join(binned_windows_df, "cell")
        .drop("cell")
    )


def find_minimax_boundaries(
    groups_df: DataFrame, num_shards: int, num_probes: int = PROBES_PER_CUT
) -> list[int]:
    """Return the shard end offsets of a contiguous split that minimises the size of the largest shard.

    Among optimal splits, prefer nearly equal shard sizes so that the last shard is not just a small remainder.
    """
    total_size, max_group_size = groups_df.agg(
        F.max("end"), F.max(F.col("end") - F.col("start"))
    ).first()
    if total_size is None:
        return [0] * num_shards
    boundaries = Boundaries(groups_df, total_size, num_probes)
    avg_shard_size = -(-total_size // num_shards)
    capacities = range(
        max(avg_shard_size, max_group_size), avg_shard_size + max_group_size + 1
    )
    capacity = capacities[
        bisect_left(
            capacities,
            True,
            key=lambda candidate: boundaries.fit(candidate, num_shards),
        )
    ]
    # A reverse greedy pass gives the earliest offset at which each shard can end so that the remaining groups fit.
    suffix_sizes = [
        0,
        *boundaries.mirrored().greedy_ends(capacity, [total_size] * (num_shards - 1)),
    ][::-1]
    end_limits = [
        max(total_size * (shard + 1) // num_shards, total_size - size)
        for shard, size in enumerate(suffix_sizes)
    ]
    return boundaries.greedy_ends(capacity, end_limits)


def _compute_shard_assignments(docs_df: DataFrame, num_shards: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("shards must be positive")
    text = null_to_empty("row.text")
    metadata_df = with_row_key(docs_df).select(
        *KEY_COLUMNS,
        "row.doc_id",
        F.struct(*content_hash(text)).alias("group"),
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    counts_df = staged(
        metadata_df.groupBy(metadata_df.columns).agg(F.count("*").alias("copies"))
    )
    groups_df = counts_df.groupBy("group").agg(
        F.min("doc").alias("first_doc"),
        F.sum(F.col("size") * F.col("copies")).alias("bytes"),
        F.sum("copies").alias("rows"),
    )
    offsets_df = with_exclusive_prefix_sums(
        groups_df, ["first_doc", "group"], start=F.col("bytes")
    )
    groups_df = staged(
        offsets_df.select(
            "group", "rows", "start", (F.col("start") + F.col("bytes")).alias("end")
        )
    )

    shard_ends = find_minimax_boundaries(groups_df.select("start", "end"), num_shards)
    group_shards_df = (
        _join_offset_windows(
            groups_df.withColumn("end", F.col("start")),
            list(zip([0, *shard_ends], shard_ends)),
            shard_ends[-1],
        )
        .filter((F.col("low") <= F.col("start")) & (F.col("start") < F.col("high")))
        .select("group", "rows", "start", F.col("window").alias("shard"))
    )
    rows_per_shard = dict(group_shards_df.groupBy("shard").sum("rows").collect())
    shard_row_offsets = array_literal(
        list(
            accumulate((rows_per_shard.get(n, 0) for n in range(num_shards)), initial=0)
        ),
        "array<bigint>",
    )
    indexed_df = with_exclusive_prefix_sums(
        counts_df.join(group_shards_df, "group").drop("group"),
        ["start", *KEY_COLUMNS],
        earlier=F.col("copies"),
    )
    return explode_copies(indexed_df).withColumn(
        "slot", F.col("earlier") + F.col("copy") - shard_row_offsets[F.col("shard")]
    )


def assign_shards(docs_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row to a shard and return its ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive from 0 within each shard. Rows with identical text share a shard, and these groups are
    ordered by minimum id. A row's size is its UTF-8 byte length plus ``RECORD_OVERHEAD``. Null text is treated as
    empty, null ids sort last, hashes break ties, and each duplicate row gets its own slot. A group larger than the
    average shard size determines the capacity, which may leave some shards empty. Other columns are ignored, and
    empty input returns no rows.
    """
    return _compute_shard_assignments(
        docs_df.select("doc_id", "text"), num_shards
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs_df: DataFrame, num_shards: int, path: str) -> None:
    """Write the rows and their ``slot`` to a new Parquet directory, partitioned by ``shard`` and sorted by slot."""
    assigned_df = (
        with_row_key(docs_df)
        .dropDuplicates(KEY_COLUMNS)
        .join(
            _compute_shard_assignments(docs_df, num_shards).select(
                *KEY_COLUMNS, "shard", "slot"
            ),
            KEY_COLUMNS,
        )
    )
    output_df = unwrap_rows(assigned_df, shard=F.col("shard"), slot=F.col("slot"))
    sorted_df = output_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
