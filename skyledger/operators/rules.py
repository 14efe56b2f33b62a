"""Row validation using named rules.

A rule is any SQL predicate, so rule sets can be defined in a configuration file. A row passes a rule
only if the predicate is true; null counts as a failure.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sql import quote_literal, quoted

Rules = Mapping[str, str]


def not_null(column: str) -> str:
    """Require a non-null value. Empty strings pass."""
    return f"{quoted(column)} IS NOT NULL"


def between(column: str, low: float, high: float) -> str:
    """Require a value within an inclusive range."""
    return f"{quoted(column)} >= {low} AND {quoted(column)} <= {high}"


def non_negative(column: str) -> str:
    """Require a value greater than or equal to zero."""
    return f"{quoted(column)} >= 0"


def positive(column: str) -> str:
    """Require a value greater than zero."""
    return f"{quoted(column)} > 0"


def one_of(column: str, *allowed: float | str) -> str:
    """Require one of the allowed values."""
    literals = (
        quote_literal(value) if isinstance(value, str) else str(value)
        for value in allowed
    )
    return f"{quoted(column)} IN ({', '.join(literals)})"


def or_null(column: str, rule: str) -> str:
    """Relax a rule so that null values pass."""
    return f"{quoted(column)} IS NULL OR ({rule})"


def _passes_all_rules(rules: Rules) -> Column:
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()) or "true")


def fails_any_rule(rules: Rules) -> Column:
    """Return a predicate for rows that fail at least one rule. Never evaluates to null."""
    return ~_passes_all_rules(rules).eqNullSafe(True)


def failed_rule_names(rules: Rules) -> Column:
    """Return the sorted, comma-separated names of the rules a row fails, or an empty string for a valid row."""
    if any(not name or "," in name for name in rules):
        raise ValueError("a rule's name must not be empty or contain a comma")
    failed_names = F.array(
        *(
            F.expr(f"IF({rules[name]}, NULL, {quote_literal(name)})")
            for name in sorted(rules)
        )
    )
    # array_compact also keeps these predicates out of the scan's generated method, which would grow too large to compile.
    return F.concat_ws(",", F.array_compact(failed_names.cast("array<string>")))


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. A plain conjunction allows predicate pushdown to the Parquet scan."""
    return df.filter(_passes_all_rules(rules))


def filter_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows that ``filter_valid_rows`` excludes, each with its ``failed_rules``."""
    return df.filter(fails_any_rule(rules)).withColumn(
        "failed_rules", failed_rule_names(rules)
    )
