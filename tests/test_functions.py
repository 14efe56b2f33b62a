"""Tests for scalar functions: decimal arithmetic, date and time parsing, keys and JSON validation."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import clock
from skyledger.functions.json_text import decode_object, is_json_object
from skyledger.functions.keys import normalize_text, surrogate_key
from skyledger.functions.sql import quote_literal
from skyledger.operators.summary import max_of, mean, summarise, total
from tests.builders import key_of, make_df
from tests.compare import values

MEASURES = {
    "mean": mean("x", rounded=True),
    "sum": total("x", rounded=True),
    "top": max_of("x", rounded=True),
}


def _each(spark, sql_type: str, cases: dict, expression: Column) -> dict:
    return dict(
        values(
            make_df(spark, f"x {sql_type}", *((case,) for case in cases)),
            "x",
            expression,
        )
    )


def _round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def _assert_decimal_results(spark, groups: list[list[float]]) -> None:
    df = make_df(
        spark,
        "g int, x double",
        *((g, x) for g, group in enumerate(groups) for x in group),
    )
    expected = []
    with localcontext(prec=60):
        for g, group in enumerate(groups):
            decimals = [Decimal(repr(x)) for x in group]
            expected.append(
                (
                    g,
                    _round_half_up(sum(decimals) / len(decimals)),
                    _round_half_up(sum(decimals)),
                    _round_half_up(max(decimals)),
                )
            )
    assert values(summarise(df.repartition(5), ["g"], MEASURES), "*") == expected


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [1.005],
        [-1.005],
        [2.675],
        [0.1, 0.2],
        [1.0049999999],
        [1.0025001, 1.0024999],
        [-0.001],
        [0.01, 0.02],
    ]
    groups += [
        [20.174999999999997],
        [999_999_999.99] * 999 + [0.005],
        [4e12, 0.005, -1e-9],
    ]
    for scale in (1, 2, 3, 9):
        groups += [
            [round(rng.uniform(-1100, 1100), scale) for _ in range(rng.randint(1, 8))]
            for _ in range(500)
        ]
    _assert_decimal_results(spark, groups)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5000, 5000) | st.integers(-(10**13), 10**13), min_size=40))
def test_rounding_matches_decimal_near_midpoints_and_for_large_sums(spark, hundredths):
    midpoints = [float(Decimal(10 * number + 5) / 1000) for number in hundredths]
    boundary_values = [
        x
        for midpoint in midpoints
        for x in (
            math.nextafter(midpoint, -math.inf),
            midpoint,
            math.nextafter(midpoint, math.inf),
        )
    ]
    _assert_decimal_results(
        spark,
        [
            boundary_values[start : start + size]
            for size in (1, 2, 7)
            for start in range(len(boundary_values))
        ],
    )


def test_mean_ignores_nulls_and_handles_extreme_values(spark):
    df = make_df(
        spark, "g int, x double", (1, None), (2, None), (2, 3.0), (3, 1e30), (3, 1e30)
    )
    all_null_row, single_value_row, extreme_row = values(
        summarise(df, ["g"], MEASURES), "g", "mean"
    )
    assert (all_null_row, single_value_row) == ((1, None), (2, 3.0))
    assert abs(extreme_row[1] / 1e30 - 1) < 1e-12


def test_timestamp_parsing_is_strict(spark):
    cases = defaultdict(lambda: None, {"2024-01-02 9:05": datetime(2024, 1, 2, 9, 5)})
    cases["2024-10-06 02:30"] = datetime(2024, 10, 6, 2, 30)
    cases["2024-02-29 23:59"] = datetime(2024, 2, 29, 23, 59)
    invalid = [
        "",
        "n/a",
        "2023-02-29 10:00",
        "2024-01-02 24:00",
        "2024-01-02 9:5",
        "2024-1-02 09:05",
        "2024-01-02",
    ]
    invalid += [
        " 2024-01-02 09:05",
        "2024-01-02 09:05\n",
        "2024-01-02 09:05:00",
        "2024-01-02T09:05",
    ]
    invalid += ["0000-01-01 00:00"]
    cases |= dict.fromkeys(invalid)
    assert _each(spark, "string", cases, clock.parse_timestamp_ntz(F.col("x"))) == cases
    assert _each(spark, "string", cases, clock.parse_local_date(F.col("x"))) == {
        k: v and v.date() for k, v in cases.items()
    }


def test_date_parsing_is_strict(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-30": None,
        "2024-2-3": None,
        "2024-02-03 ": None,
        "2024": None,
    }
    assert _each(spark, "string", cases, clock.parse_date(F.col("x"))) == cases


def test_epoch_to_utc_date_rounds_down_and_returns_null_on_overflow(spark):
    cases = {
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        86400: date(1970, 1, 2),
        2**62: None,
    }
    assert _each(spark, "bigint", cases, clock.epoch_to_utc_date(F.col("x"))) == cases


def test_surrogate_key_hashes_text_without_normalization(spark):
    locations = [
        ("Alba", "North", "Erewhon"),
        (" ALBA", "", "Erewhon"),
        ("Älba", "North", "Ä"),
    ]
    df = make_df(spark, "a string, b string, c string", *locations)
    assert values(df, surrogate_key("a", "b", "c")) == sorted(
        key_of(*location) for location in locations
    )


def test_normalize_text_trims_only_spaces_and_skips_unicode_normalization(spark):
    cases = {"  ÄLBA ": "älba", "ÄLBA": "älba", "\tAlba": "\talba"}
    assert _each(spark, "string", cases, normalize_text("x")) == cases


def test_quoted_literal_round_trips(spark):
    text = 'it\'s a \\ "test" of ${env:HOME} and ${spark.app.name}\n'
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text


def test_json_validation_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"__seal": 1}',
        '{"a": "\\u00e4"}',
    ]
    # Synthetic, deliberately invalid inputs.
    invalid = [
        None,
        "",
        " ",
        "null",
        "1",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
    ]
    invalid += [
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
    ]
    invalid += ["<html></html>", '{},{"__seal": "1"}]']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert _each(spark, "string", cases, is_json_object("x")) == cases
    assert {text: decode_object(text) is not None for text in cases} == cases
