"""Window operations on keyed series that avoid sorting all of a key's rows in one task.

A series has one row per key and position, where the position is an integer such as an epoch.
These operators partition it into blocks of ``block`` positions (``DEFAULT_BLOCK_SECONDS`` by default),
which bounds window partition size regardless of key skew, and then reconcile block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY, epoch_to_period

DEFAULT_BLOCK_SECONDS = 7 * SECONDS_PER_DAY

# Returns a column's value from the previous row.
LagFunction = Callable[[Column | str], Column]


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_window(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    behind: int = 0,
    ahead: int = 0,
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add window columns whose lookback and lookahead are limited to ``behind`` and ``ahead`` positions.

    ``build_columns`` receives the window, ordered by position. Rows near a block boundary are replicated into
    the adjacent block, so only one shuffle is needed. Rows beyond these limits may or may not be visible.
    """
    position_expr = F.col(position)
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    return (
        df.withColumn(
            "_block",
            F.explode(
                F.sequence(
                    epoch_to_period(position_expr - ahead, block),
                    epoch_to_period(position_expr + behind, block),
                )
            ),
        )
        .withColumns(dict(build_columns(block_window)))
        .filter(F.col("_block") == epoch_to_period(position_expr, block))
        .drop("_block")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value_columns: Sequence[str] = (),
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``next_<column>`` for the position and each value column, regardless of the gap to the next row.

    The first row of each block is replicated into the previous non-empty block for the same key.
    """
    columns = (position, *value_columns)
    block_id = epoch_to_period(F.col(position), block)
    bucketed_df = df.withColumn("_block", block_id)
    lookahead_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(*(F.min_by(column, position).alias(column) for column in columns))
        .withColumn(
            "_block", F.lag("_block").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .dropna(subset="_block")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(position)
    return (
        bucketed_df.unionByName(lookahead_df, allowMissingColumns=True)
        .withColumns(
            {f"next_{column}": F.lead(column).over(block_window) for column in columns}
        )
        .filter(F.col("_block") == block_id)
        .drop("_block")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    weight: Column,
    block: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and the key's ``grand_total``.

    Each block is prefixed with an offset row that holds the total weight of the key's earlier blocks.
    """
    bucketed_df = df.withColumns(
        {"_block": epoch_to_period(F.col(position), block), "_weight": weight}
    )
    key_window = Window.partitionBy(*keys)
    offsets_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *keys,
            "_block",
            (
                F.sum("_sum").over(_cumulative_window(key_window.orderBy("_block")))
                - F.col("_sum")
            ).alias("_weight"),
            F.sum("_sum").over(key_window).alias("_total"),
        )
    )
    block_window = _cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(F.asc_nulls_first(position))
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                "running_total": F.sum("_weight").over(block_window),
                "grand_total": F.max("_total").over(block_window),
            }
        )
        .filter(F.isnull("_total"))
        .drop("_block", "_weight", "_total")
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    continues_run: Callable[[LagFunction], Column],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate runs of consecutive rows, starting a new run wherever ``continues_run`` is not true (gaps and islands).

    Each key is sorted in one task, so use this only for series that are short by construction, such as
    a single block or one row per day.
    """
    key_window = Window.partitionBy(*keys).orderBy(position)
    run_start_flag = F.when(
        continues_run(lambda column: F.lag(column).over(key_window)), 0
    ).otherwise(1)
    return (
        df.withColumn("_opens", run_start_flag)
        .withColumn("_stretch", F.sum("_opens").over(_cumulative_window(key_window)))
        .groupBy(*keys, "_stretch")
        .agg(*aggregates)
        .drop("_stretch")
    )


def find_equal_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value_columns: Sequence[str],
    block: int = DEFAULT_BLOCK_SECONDS,
    least_rows: int = 1,
) -> DataFrame:
    """Find maximal runs of at least ``least_rows`` consecutive rows with equal values.

    Returns the keys, the value columns, ``run_start``, ``run_end`` and ``run_rows``. Only a block's first and
    last runs can cross a boundary, so only those are merged across blocks in the second pass.
    """
    first_values = [F.first(column).alias(column) for column in value_columns]
    meets_min_length = F.col("run_rows") >= least_rows

    def equals_previous(lag: LagFunction) -> Column:
        return F.struct(*value_columns) == lag(F.struct(*value_columns))

    block_window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    partial_runs_df = aggregate_runs(
        df.select(
            *keys,
            position,
            *value_columns,
            epoch_to_period(F.col(position), block).alias("_block"),
        ),
        [*keys, "_block"],
        position,
        equals_previous,
        *first_values,
        F.min(position).alias("run_start"),
        F.max(position).alias("run_end"),
        F.count("*").alias("run_rows"),
    ).withColumns(
        {
            "_first": F.lag("run_start").over(block_window).isNull(),
            "_last": F.lead("run_start").over(block_window).isNull(),
        }
    )
    at_boundary = F.col("_first") | F.col("_last")
    runs_df = aggregate_runs(
        partial_runs_df.filter(at_boundary | meets_min_length).withColumn(
            "_block", F.when(~at_boundary, F.col("_block"))
        ),
        [*keys, "_block"],
        "run_start",
        lambda lag: F.col("_first") & equals_previous(lag),
        *first_values,
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("run_rows").alias("run_rows"),
    )
    return runs_df.filter(meets_min_length).drop("_block")
