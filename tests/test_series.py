"""Tests that block-wise series operators match a full sort per key, regardless of block boundaries."""

import math
import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from skyledger.operators.quantiles import median, percentile, build_ranked_histogram
from skyledger.operators.series import (
    find_equal_value_runs,
    with_next,
    with_running_total,
    with_window,
)
from tests.builders import make_df
from tests.compare import values

_rng = random.Random(3)
SERIES = {
    "busy": [
        (t, _rng.choice([1, 1, 1, 2]))
        for t in sorted(_rng.sample(range(-60, 200), 180))
    ],
    "flat": [(t, 4) for t in range(0, 90, 7)],
    "lone": [(5, 1)],
    "sparse": [
        (t, _rng.choice([1, 2])) for t in sorted(_rng.sample(range(-500, 500), 25))
    ],
}
parametrize_block_sizes = pytest.mark.parametrize("block", [1, 10, 10_000])


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark,
        "k string, t bigint, v int",
        *((k, t, v) for k, series in SERIES.items() for t, v in series),
    )


@parametrize_block_sizes
def test_next_row(rows, block):
    expected = [
        (k, *row, *next_row)
        for k, s in SERIES.items()
        for row, next_row in zip(s, [*s[1:], (None, None)])
    ]
    assert values(with_next(rows, ["k"], "t", ["v"], block), "*") == expected


@parametrize_block_sizes
def test_running_total(rows, block):
    expected = [
        (k, t, running_total, sum(v for _, v in s))
        for k, s in SERIES.items()
        for (t, _), running_total in zip(s, accumulate(v for _, v in s))
    ]
    actual_df = with_running_total(rows, ["k"], "t", F.col("v"), block)
    assert values(actual_df, "k", "t", "running_total", "grand_total") == expected


@parametrize_block_sizes
def test_bounded_range_window(rows, block):
    def count_in_range(window_spec):
        return {"n": F.count("*").over(window_spec.rangeBetween(-25, 4))}

    expected = [
        (k, t, sum(t - 25 <= u <= t + 4 for u, _ in s))
        for k, s in SERIES.items()
        for t, _ in s
    ]
    assert (
        values(
            with_window(
                rows, ["k"], "t", count_in_range, behind=25, ahead=4, block=block
            ),
            "k",
            "t",
            "n",
        )
        == expected
    )


@parametrize_block_sizes
@pytest.mark.parametrize("least_rows", [1, 4])
def test_equal_value_runs(rows, block, least_rows):
    runs = [
        (k, v, [t for t, _ in run])
        for k, s in SERIES.items()
        for v, run in groupby(s, key=lambda row: row[1])
    ]
    actual_df = find_equal_value_runs(rows, ["k"], "t", ["v"], block, least_rows)
    expected = [
        (k, ts[0], ts[-1], len(ts), v) for k, v, ts in runs if len(ts) >= least_rows
    ]
    assert values(actual_df, "k", "run_start", "run_end", "run_rows", "v") == expected


def test_quantiles_are_exact_across_blocks_and_for_null_keys(spark):
    rng = random.Random(4)
    groups = {
        None: [3, 3, 8, -1],
        1: [5],
        2: [rng.randrange(-400_000, 400_000) for _ in range(999)] + [7] * 501,
    }
    df = make_df(
        spark,
        "k int, v bigint",
        *((k, v) for k, group in groups.items() for v in group),
    )
    actual_df = (
        build_ranked_histogram(df, ["k"], "v")
        .groupBy("k")
        .agg(median("v"), percentile("v", 95))
    )
    expected = [
        (k, statistics.median(g), sorted(g)[math.ceil(len(g) * 95 / 100) - 1])
        for k, g in groups.items()
    ]
    assert values(actual_df, "*") == expected
