"""Streaming table sinks with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.summary import (
    Measures,
    PartialAggregate,
    build_measure_columns,
    get_required_columns,
    build_partial_aggregates,
)
from skyledger.sources.table import FeedOffsets, Table


def build_foreach_batch_writer(
    stream_df: DataFrame,
    table: Table,
    feed: str,
    write_batch: Callable[[DataFrame, FeedOffsets], None],
) -> DataStreamWriter:
    """Return an unstarted writer that passes each micro-batch and its feed offset to ``write_batch``.

    Spark may replay the last micro-batch after a restart. Writes are idempotent because a table skips offsets
    it has already committed. The checkpoint is stored in the table's directory to keep the two in sync.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.folder.path}/streams/{feed}"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, {feed: batch_id})
    )


@dataclass(frozen=True)
class StreamingAggregateTable:
    """A table of measures per key, updated incrementally from a stream.

    Unrounded partial aggregates are stored with the measures. A single aggregation merges each micro-batch into them.
    """

    table: Table
    keys: Sequence[str]
    measures: Measures

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Create the table if it does not exist, and return the writer that updates it."""
        row_partials, merged_partials = (
            build_partial_aggregates(self.measures, to_column)
            for to_column in (PartialAggregate.of_one_row, PartialAggregate.of_totals)
        )
        measure_columns = build_measure_columns(self.measures, PartialAggregate.stored)

        def aggregate_partials(partials_df: DataFrame) -> DataFrame:
            return (
                partials_df.groupBy(*self.keys)
                .agg(*merged_partials)
                .select("*", *measure_columns)
            )

        def merge_batch(batch_df: DataFrame, offsets: FeedOffsets) -> None:
            self.table.rewrite(
                lambda existing_df: aggregate_partials(
                    existing_df.drop(*self.measures).unionByName(
                        batch_df.select(*self.keys, *row_partials)
                    )
                ),
                self.table.partitions_of(batch_df),
                offsets,
            )

        self.table.create(
            aggregate_partials(stream_df.select(*self.keys, *row_partials)).schema
        )
        # Select the required columns up front, since Spark cannot prune columns across the foreachBatch boundary.
        required_columns = dict.fromkeys(
            [*self.keys, *get_required_columns(self.measures)]
        )
        return build_foreach_batch_writer(
            stream_df.select(*required_columns), self.table, "readings", merge_batch
        )

    def read(self) -> DataFrame:
        """Return the keys and their current measures."""
        return self.table.read().select(*self.keys, *self.measures)
