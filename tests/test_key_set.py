"""KeySet lookups return exact results whether or not the keys are broadcast."""

import pytest

from skyledger import session
from skyledger.operators import key_set
from skyledger.operators.key_set import KeySet
from tests.builders import make_df
from tests.compare import get_explain_plan, values


@pytest.mark.parametrize(
    ("broadcast_rows", "words", "key_type"),
    [(1000, 1000, "int"), (0, 1000, "int"), (0, 1, "int"), (0, 1000, "bigint")],
    ids=["broadcast", "sieve", "overfull sieve", "other type"],
)
def test_semi_and_anti_joins_are_exact_and_preserve_duplicates(
    spark, monkeypatch, broadcast_rows, words, key_type
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(key_set, "MAX_WORDS", words)
    lookup_keys = [None, *range(0, 300, 3)]
    pairs = [(k, 1) for k in (None, *range(300)) for _ in range(2)]
    keys = KeySet(make_df(spark, f"k {key_type}", *zip(lookup_keys)))
    df = make_df(spark, "k int, v int", *pairs)
    assert values(keys.inside(df), "*") == [
        pair for pair in pairs if pair[0] in lookup_keys
    ]
    assert values(keys.outside(df), "*") == [
        pair for pair in pairs if pair[0] not in lookup_keys
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "sieve"])
def test_lookup_pushes_key_range_down_to_scan(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    spark.range(100).write.parquet(path := str(tmp_path / "rows"))
    matched_df = KeySet(make_df(spark, "id bigint", (40,), (45,))).inside(
        spark.read.parquet(path)
    )
    assert "And(GreaterThanOrEqual(id,40),LessThanOrEqual(id,45))" in get_explain_plan(
        matched_df
    )
    assert values(matched_df, "id") == [40, 45]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "sieve"])
@pytest.mark.parametrize(
    "wanted",
    [[], [None], [5], [-(2**63), 2**63 - 1]],
    ids=["none", "null", "one", "extreme"],
)
def test_edge_case_key_ranges_do_not_drop_rows(
    spark, monkeypatch, broadcast_rows, wanted
):
    monkeypatch.setattr(session, "BROADCAST_ROWS", broadcast_rows)
    row_keys = [None, None, -(2**63), 4, 5, 5, 6, 2**63 - 1]
    keys = KeySet(make_df(spark, "k bigint", *zip(wanted)))
    df = make_df(spark, "k bigint", *zip(row_keys))
    assert values(keys.inside(df), "k") == [k for k in row_keys if k in wanted]
    assert values(keys.outside(df), "k") == [k for k in row_keys if k not in wanted]
