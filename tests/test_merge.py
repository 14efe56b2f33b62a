"""Tests for deduplication, upserts and change detection, validated against pure Python reference implementations."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.operators import merge
from skyledger.operators.merge import (
    apply_changes,
    get_latest_per_key,
    repeated_keys,
    replace_groups,
    upsert,
    upsert_changes,
    upsert_unique,
)
from tests.builders import make_df
from tests.compare import values

KEYS = st.integers(0, 6)
VALUES = st.none() | st.integers(0, 2)
KEY_VALUE_MAPS = st.dictionaries(KEYS, VALUES)
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def _make_key_value_df(spark, pairs):
    return make_df(spark, "k int, v int", *pairs)


@hypothesis_settings
@given(stored=st.lists(st.tuples(KEYS, VALUES), min_size=4), incoming=KEY_VALUE_MAPS)
def test_upsert_updates_all_matched_rows_and_inserts_unmatched_rows(
    spark, stored, incoming
):
    expected = [(k, incoming.get(k, v)) for k, v in stored]
    expected += [kv for kv in incoming.items() if kv[0] not in dict(stored)]
    merged_df = upsert(
        _make_key_value_df(spark, stored),
        _make_key_value_df(spark, incoming.items()),
        ["k"],
    )
    assert Counter(values(merged_df, "*")) == Counter(expected)


@hypothesis_settings
@given(
    before=KEY_VALUE_MAPS,
    incoming=st.lists(st.tuples(KEYS, VALUES), min_size=4),
    keep_newer=st.booleans(),
)
def test_applying_change_feed_reproduces_upsert_result(
    spark, before, incoming, keep_newer
):
    def get_latest_version(key):
        candidates = [
            v
            for k, v in [*incoming, *(before.items() if keep_newer else ())]
            if k == key
        ]
        return max(candidates, key=lambda v: -1 if v is None else v)

    after = before | {k: get_latest_version(k) for k, _ in incoming}
    expected = [("insert", k, v) for k, v in after.items() if k not in before]
    for k in (k for k in before if before[k] != after[k]):
        expected += [
            ("update_preimage", k, before[k]),
            ("update_postimage", k, after[k]),
        ]

    target_df = _make_key_value_df(spark, before.items())
    changes_df = upsert_changes(
        target_df,
        _make_key_value_df(spark, incoming),
        ["k"],
        ["v"],
        keep_newer=keep_newer,
    )
    assert Counter(values(changes_df, "*")) == Counter(expected)
    assert values(apply_changes(target_df, changes_df, ["k"]), "*") == sorted(
        after.items()
    )


def test_upsert_preserves_duplicates_spanning_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(merge, "COPIES_PER_LOT", 3)
    target_df = _make_key_value_df(
        spark, [(k, 0) for k in range(1, 12) for _ in range(k)]
    )
    merged_df = upsert(
        target_df, _make_key_value_df(spark, [(k, 1) for k in range(1, 12)]), ["k"]
    )
    assert Counter(values(merged_df, "*")) == {(k, 1): k for k in range(1, 12)}


def test_null_keys_never_match(spark):
    assert values(
        upsert(
            _make_key_value_df(spark, [(None, 1)]),
            _make_key_value_df(spark, [(None, 2)]),
            ["k"],
        ),
        "v",
    ) == [1, 2]


def test_latest_per_key_keeps_entire_row_and_breaks_ties_deterministically(spark):
    rows = [(1, 2, None, "new"), (1, 1, 5, "old"), (1, None, 9, "unknown")]
    rows += [(2, 1, 1, "z"), (2, 1, 2, "a"), (2, 1, 2, "a")]
    for ordered_rows in (rows, rows[::-1]):
        df = make_df(spark, "k int, version int, a int, b string", *ordered_rows)
        assert values(get_latest_per_key(df, ["k"], ["version"]), "*") == [
            (1, 2, None, "new"),
            (2, 1, 2, "a"),
        ]


def test_older_source_row_overwrites_target_unless_keep_newer_is_set(spark):
    target_df = _make_key_value_df(spark, [(1, 5), (2, 5)])
    source_df = _make_key_value_df(spark, [(1, 3), (1, 4), (3, 1)])
    assert values(upsert_unique(target_df, source_df, ["k"], ["v"]), "*") == [
        (1, 4),
        (2, 5),
        (3, 1),
    ]
    assert values(
        upsert_unique(target_df, source_df, ["k"], ["v"], keep_newer=True), "*"
    ) == [(1, 5), (2, 5), (3, 1)]


def test_replace_groups_handles_null_keys_and_empty_replacements(spark):
    target_df = _make_key_value_df(spark, [(None, 1), (1, 1), (1, 2), (2, 1)])
    groups_df = make_df(spark, "k int", (None,), (1,))
    assert values(
        replace_groups(target_df, groups_df, _make_key_value_df(spark, [(None, 7)])),
        "*",
    ) == [(None, 7), (2, 1)]


def test_duplicate_key_is_reported_once_with_its_count(spark):
    assert values(
        repeated_keys(
            _make_key_value_df(spark, [(1, 1), (1, 1), (1, 2), (2, 1)]), ["k"]
        ),
        "*",
    ) == [(1, 3)]
