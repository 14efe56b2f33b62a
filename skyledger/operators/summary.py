"""Grouped summaries built from partial aggregates that can be stored and merged later.

A measure consists of partial aggregates (sums, counts, minima and maxima) and a final formula. Batch jobs apply
both at once. Streaming jobs store and incrementally update the partials, so rounding errors never accumulate.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import SumParts, rest_of, thousandths_of
from skyledger.functions.sql import quoted

# Maps each kind of partial aggregate to its per-row expression and its merge function.
_AGGREGATE_KINDS = {
    "count": (
        lambda column: F.lit(column == "*" or F.isnotnull(column)).cast("bigint"),
        F.sum,
    ),
    "thousandths": (thousandths_of, F.try_sum),
    "rest": (rest_of, F.try_sum),
    "rough": (lambda column: F.col(column).cast("double"), F.sum),
    "max": (F.col, F.max),
    "min": (F.col, F.min),
}


class PartialAggregate(NamedTuple):
    """The count, maximum or minimum of a column, or one component of its ``SumParts``."""

    kind: str
    column: str

    @property
    def name(self) -> str:
        """The name of the column that stores this partial aggregate."""
        return "_rows" if self.column == "*" else f"_{self.kind}_{self.column}"

    def stored(self) -> Column:
        return F.col(self.name)

    def of_one_row(self) -> Column:
        return _AGGREGATE_KINDS[self.kind][0](self.column)

    def of_rows(self) -> Column:
        return (
            F.count(self.column)
            if self.kind == "count"
            else _AGGREGATE_KINDS[self.kind][1](self.of_one_row())
        )

    def of_totals(self) -> Column:
        return _AGGREGATE_KINDS[self.kind][1](self.name)


class Measure(NamedTuple):
    """Partial aggregates and a formula that takes their columns in the same order."""

    totals: tuple[PartialAggregate, ...]
    formula: Callable[..., Column] = lambda value: value


Measures = Mapping[str, Measure]


def row_count() -> Measure:
    """Return a measure for the row count."""
    return Measure((PartialAggregate("count", "*"),))


def _sum_partials(column: str) -> tuple[PartialAggregate, ...]:
    return tuple(PartialAggregate(kind, column) for kind in SumParts._fields)


def total(column: str, *, rounded: bool = False) -> Measure:
    """Return a measure for the decimal sum, optionally rounded to two places."""
    return Measure(
        _sum_partials(column),
        lambda *parts: (
            SumParts(*parts).two_places() if rounded else SumParts(*parts).nearest()
        ),
    )


def mean(column: str, *, rounded: bool = False) -> Measure:
    """Return a measure for the decimal mean of the non-null values, optionally rounded to two places."""

    def compute_mean(count: Column, *parts: Column) -> Column:
        return (
            SumParts(*parts).two_places(count)
            if rounded
            else SumParts(*parts).nearest() / count
        )

    return Measure(
        (PartialAggregate("count", column), *_sum_partials(column)), compute_mean
    )


def max_of(column: str, *, rounded: bool = False) -> Measure:
    """Return a measure for the maximum, optionally rounded to two places."""
    return Measure(
        (PartialAggregate("max", column),),
        lambda value: F.round(value, 2) if rounded else value,
    )


def min_of(column: str) -> Measure:
    """Return a measure for the minimum."""
    return Measure((PartialAggregate("min", column),))


def at_least(measure: Measure, threshold: float) -> Measure:
    """Return a boolean measure that is true when ``measure`` is at least ``threshold``."""
    return Measure(
        measure.totals, lambda *partials: measure.formula(*partials) >= threshold
    )


def get_required_columns(measures: Measures) -> list[str]:
    """Return the names of the input columns that the measures require."""
    return sorted(
        {partial.column for measure in measures.values() for partial in measure.totals}
        - {"*"}
    )


def build_measure_columns(
    measures: Measures, to_column: Callable[[PartialAggregate], Column]
) -> list[Column]:
    """Build a named column for each measure, resolving its partial aggregates with ``to_column``."""
    return [
        measure.formula(*map(to_column, measure.totals)).alias(name)
        for name, measure in measures.items()
    ]


def build_partial_aggregates(
    measures: Measures,
    to_column: Callable[[PartialAggregate], Column] = PartialAggregate.of_rows,
) -> list[Column]:
    """Build the measures' distinct partial aggregates, which can be merged across windows, groups or increments."""
    partials = dict.fromkeys(
        partial for measure in measures.values() for partial in measure.totals
    )
    return [to_column(partial).alias(partial.name) for partial in partials]


def summarise(
    df: DataFrame, keys: Sequence[Column | str], measures: Measures
) -> DataFrame:
    """Compute the measures per key in one hash aggregation with a map-side combine."""
    partials_df = df.groupBy(*keys).agg(*build_partial_aggregates(measures))
    return partials_df.select(
        *map(quoted, partials_df.columns[: len(keys)]),
        *build_measure_columns(measures, PartialAggregate.stored),
    )
