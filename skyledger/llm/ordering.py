"""Global prefix sums and balanced range partitioning, without moving the data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tables import array_literal, staged

MOST_RANGES = 100_000


def with_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], **weights: Column
) -> DataFrame:
    """Add one column per keyword argument with the sum of that integer weight over all preceding rows.

    ``order`` must have no ties. Rows are range-partitioned and staged to keep the partitions stable. Only partition
    totals are collected, and running sums are computed within each partition. The result does not depend on the
    partition boundaries.
    """
    partitioned_df = staged(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    totals = {row["_range"]: row for row in totals_df.collect()}
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_prefix_sum(name: str) -> Column:
        range_totals = (
            totals[index][name] if index in totals else 0
            for index in range(max(totals, default=0))
        )
        range_offset = array_literal(
            list(accumulate(range_totals, initial=0)), "array<bigint>"
        )[F.col("_range")]
        return range_offset + F.sum(weights[name]).over(window) - weights[name]

    return partitioned_df.withColumns(
        {name: build_prefix_sum(name) for name in weights}
    ).drop("_range")


def compute_range_boundaries(
    df: DataFrame, order: Sequence[str], weight: Column, min_weight: int
) -> list[dict]:
    """Split the rows into ranges of equal weight and return the first key of each range.

    ``order`` must name long columns and have no ties. Unlike the sampled boundaries of ``repartitionByRange``, these
    are computed from all rows and are deterministic. Ranges grow beyond ``min_weight`` if there would otherwise be
    more than ``MOST_RANGES``, which limits the data collected to the driver.
    """
    prefix_sums_df = staged(with_exclusive_prefix_sums(df, order, before=weight))
    range_weight = max(
        min_weight,
        (prefix_sums_df.agg(F.max("before")).first()[0] or 0) // MOST_RANGES + 1,
    )
    keys_df = prefix_sums_df.groupBy(F.expr(f"before div {range_weight}")).agg(
        F.min(F.struct(*order)).alias("first")
    )
    return [key.asDict() for key in sorted(keys_df.select("first.*").collect())]


def find_range_index(order: Sequence[str], boundaries: list[dict]) -> Column:
    """Return each row's range index by binary search over the output of ``compute_range_boundaries``."""
    start_keys = array_literal(
        boundaries, f"array<struct<{', '.join(f'{name}: bigint' for name in order)}>>"
    )
    step_sizes = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(start_keys, index + step) <= F.struct(*order), index + step
        ).otherwise(index)

    return F.aggregate(step_sizes, F.lit(0), advance)
