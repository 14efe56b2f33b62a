import os
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.llm import line_dedup, queries
from skyledger.llm.line_dedup import dedup_lines, strip_repeated_lines
from skyledger.llm.line_suffixes import suffix_array, with_lcp
from tests.compare import values
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def reference_dedup(rows, min_lines, min_chars):
    """Deduplicate lines by brute force, tracking every run of up to ``min_lines`` lines in corpus order.

    Longer runs need no tracking because they are composed of these shorter runs.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().split()
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + min_lines, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[index] for index in nonblank_indices[start:end])
                if run in seen and (
                    len(run) == min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(nonblank_indices[start:end])
                seen.add(run)
        deduped_text = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(nonblank_indices),
            len(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


def test_suffix_array_is_sorted_with_exact_lcp(spark, many_partitions):
    rng = random.Random(0)
    passage = rng.choices([1, 2, 3], k=23)
    sequences = [
        rng.choices([1, 1, 2, 2, 3, None], k=rng.randrange(30)) for _ in range(40)
    ]
    sequences += [
        [1] * 21,
        [1, 2] * 11,
        passage,
        passage,
        passage[:13] + [4] + passage[14:],
        passage[5:21],
    ]
    lines = [
        (doc, 0, pos, line_id)
        for doc, ids in enumerate(sequences)
        for pos, line_id in enumerate(ids)
        if line_id
    ]
    lines_df = spark.createDataFrame(
        lines, "doc long, digest long, at int, line_id long"
    )
    actual = values(
        with_lcp(suffix_array(lines_df)), "index", "doc", "at", "length", "lcp"
    )

    tails = [[*sequences[doc][pos:], None] for _, doc, pos, _, _ in actual]
    suffixes = [tail[: tail.index(None)] for tail in tails]
    assert [row[0] for row in actual] == list(range(len(lines)))
    assert suffixes == sorted(suffixes)
    assert [row[3] for row in actual] == [len(suffix) for suffix in suffixes]
    assert [row[4] for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in pairwise([[], *suffixes])
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 999), (3, 12), (5, 999)])
def test_duplicate_run_removal_matches_reference(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    choices = ["a", "b", "", " \r", "six ch", "é😀", "a line that counts alone"]
    rows = [
        (n, "\n".join(rng.choices([*choices, f"only in {n}"], k=rng.randrange(16))))
        for n in range(150)
    ]
    rows += [
        (500, "\n".join([*map(str, range(30_000)), choices[-1]])),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("n_lines", F.lit("replaced"))
    actual = collect_sorted_tuples(
        dedup_lines(docs_df, min_lines, min_chars),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert actual == reference_dedup(rows, min_lines, min_chars)
    assert any(n_removed for *_, n_removed in actual)


def test_identical_segments_are_sorted_once_and_keep_partial_matches(
    spark, monkeypatch
):
    sorted_lines = []

    def suffix_array_spy(lines):
        sorted_lines.extend(values(lines, "doc", "at"))
        return suffix_array(lines)

    monkeypatch.setattr(line_dedup, "suffix_array", suffix_array_spy)
    rows = [
        (n, f"only in {n}\na\nb\nc\nd\nalso only in {n}\na\nb\nc\nd")
        for n in range(1, 200)
    ]
    rows += [(0, "b\nc\nd"), (200, "a\nb")]
    actual = collect_sorted_tuples(
        dedup_lines(make_documents_df(spark, rows), 3, 50),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )
    assert actual == reference_dedup(rows, 3, 50)
    assert sorted_lines == [(0, 0), (0, 1), (0, 2), (1, 2), (1, 3), (1, 4)]


def test_strip_repeated_lines_drops_only_fully_duplicated_documents(spark):
    menu = "Home\nAbout\n\nContact"
    docs_df = make_documents_df(
        spark,
        [
            (None, menu),
            (1, menu),
            (2, f"{menu}\nNews"),
            (3, "Home\nNews"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = strip_repeated_lines(docs_df, 3, 50)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text") == [
        (1, menu),
        (2, "\nNews"),
        (3, "Home\nNews"),
        (4, None),
        (5, ""),
    ]
    assert values(strip_repeated_lines(docs_df), "doc_id", "text") == [
        (1, menu),
        (2, "\nNews"),
        (4, None),
        (5, ""),
    ]


def test_keeps_only_first_occurrence_of_short_line_regardless_of_frequency(spark):
    rows = [(n, f"only in {n}\nBack to top") for n in range(40)] + [
        (40, "Yes.\nfirst"),
        (41, "second\nYes."),
    ]
    expected = [
        rows[0],
        *((n, f"only in {n}") for n in range(1, 40)),
        rows[40],
        (41, "second"),
    ]
    assert (
        values(dedup_lines(make_documents_df(spark, rows)), "doc_id", "text")
        == expected
    )


def test_deduplicated_lines_query_matches_reference(spark, data_dir):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(
        queries.deduplicated_lines(spark, data_dir)
    ) == reference_dedup(rows, 1, 0)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
