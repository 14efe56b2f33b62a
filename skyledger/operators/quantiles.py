"""Exact order statistics over integer values, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.series import with_running_total
from skyledger.session import checkpoint_eagerly

_VALUES_PER_BLOCK = 1 << 16


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct value, with its ``frequency`` and any additional aggregates.

    ``running_total`` is the cumulative frequency and ``grand_total`` is the group size. Group the
    result by the keys and select values with ``value_at_rank``. Unlike Spark's exact percentile,
    this never holds all of a group's values in one task.
    """
    histogram_df = checkpoint_eagerly(
        df.groupBy(*keys, value_column).agg(
            F.count("*").alias("frequency"), *aggregates
        )
    )
    return with_running_total(
        histogram_df, keys, value_column, F.col("frequency"), _VALUES_PER_BLOCK
    )


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at a 1-based rank. Fractional ranks are rounded up."""
    return F.min(F.when(F.col("running_total") >= rank, F.col(value_column)))


def percentile(value_column: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least this percentage of the group at or below it."""
    return value_at_rank(value_column, F.col("grand_total") * percent / 100)


def median(value_column: str) -> Column:
    """Return the median, averaging the two middle values for even-sized groups."""
    midpoint = F.col("grand_total") / 2
    return (
        value_at_rank(value_column, midpoint) / 2
        + value_at_rank(value_column, midpoint + 0.5) / 2
    )
