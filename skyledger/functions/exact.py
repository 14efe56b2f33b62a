"""Decimal arithmetic on DOUBLE columns.

Values are interpreted by their shortest decimal representation: 1.005 rounds to 1.01, and 0.1 + 0.2 is 0.3. Casting
every value to DECIMAL would be slow, and an out-of-range value would become null or fail the job, so sums have three
components. Exact multiples of 0.001, which cover nearly all values, are summed as scaled integers. The rest are summed
as DECIMAL with scale 20. A floating-point sum is the fallback from 1e15, where a double cannot resolve hundredths.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.sql import quoted

_DECIMAL_TYPE = "decimal(37, 20)"
_EXACT_MAGNITUDE_LIMIT = 1e15


def _as_decimal(value: Column) -> Column:
    """Cast a double to DECIMAL, returning null beyond 1e17."""
    return value.try_cast(_DECIMAL_TYPE)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def exceeds_by(value: Column, baseline: Column, margin: int) -> Column:
    """Check ``value - baseline > margin``, using DECIMAL near the boundary and doubles elsewhere."""
    excess = value - baseline - margin
    return F.when(
        F.abs(excess) < 1e-6, _as_decimal(value) - _as_decimal(baseline) > margin
    ).otherwise(excess > 0)


def _is_exact_thousandths_sql(column: str) -> str:
    return f"abs(double({column})) < 1e9 AND rint({column} * 1e3) / 1e3 = {column}"


def thousandths_of(column: str) -> Column:
    """Scale exact multiples of 0.001 to integer thousandths, returning 0 for other values."""
    identifier = quoted(column)
    return F.expr(
        f"if({_is_exact_thousandths_sql(identifier)}, bigint(rint({identifier} * 1e3)), 0)"
    )


def rest_of(column: str) -> Column:
    """Return null for exact multiples of 0.001 and cast other values to DECIMAL."""
    identifier = quoted(column)
    return F.expr(
        f"if({_is_exact_thousandths_sql(identifier)}, NULL, try_cast({identifier} AS {_DECIMAL_TYPE}))"
    )


class SumParts(NamedTuple):
    """The integer, decimal and floating-point components of a sum. Each can be re-aggregated independently."""

    thousandths: Column
    rest: Column
    rough: Column

    def nearest(self) -> Column:
        """Return the double nearest to the decimal sum, or null if there are no values."""
        return F.coalesce(
            self._exactly(self.thousandths / 1000, self._decimal().cast("double")),
            self.rough,
        )

    def two_places(self, count: Column | int = 1) -> Column:
        """Divide the sum by ``count`` and round half away from zero to two decimal places. Never returns -0."""
        half_cents = _div(
            self._exactly(
                _div(self.thousandths, 5), _div(self._decimal(), F.expr("0.005"))
            ),
            count,
        )
        return F.coalesce(
            (half_cents - _div(half_cents, 2)) / 100, F.round(self.rough / count, 2)
        )

    def _decimal(self) -> Column:
        return _as_decimal(self.thousandths * F.expr("0.001")) + _as_decimal(self.rest)

    def _exactly(self, integer_result: Column, decimal_result: Column) -> Column:
        """Use the decimal result if ``rest`` is set, else the integer result. Return null if the sum is too large."""
        exact_result = F.when(self.rest.isNull(), integer_result).otherwise(
            decimal_result
        )
        return F.when(F.abs(self.rough) < _EXACT_MAGNITUDE_LIMIT, exact_result)


def decimal_sum(column: str) -> Column:
    """Aggregate a column to the double nearest to its decimal sum."""
    return SumParts(
        F.try_sum(thousandths_of(column)), F.try_sum(rest_of(column)), F.sum(column)
    ).nearest()
