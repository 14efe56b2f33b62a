"""Deduplicate repeated runs of lines, keeping the first occurrence. Uses only built-in Spark functions.

Lines that occur more than once are assigned ids, and a suffix array is built over the documents' id sequences. All
occurrences of a run of d lines are adjacent in that array and form an interval whose longest common prefix (LCP) values
are at least d. The minimum LCP gives how far the run can be extended. The earliest occurrence in each interval is kept
and the rest are removed.

A repeated run cannot span a unique line, so documents are split into segments at unique lines. Identical segments would
stay tied through every sort pass, so they are deduplicated before sorting and their later copies are removed entirely.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.line_suffixes import (
    POSITION_COLUMNS,
    with_sparse_rank,
    suffix_array,
    with_lcp,
)
from skyledger.llm.ordering import with_exclusive_prefix_sums
from skyledger.llm.tables import (
    KEY_COLUMNS,
    content_hash,
    with_row_key,
    staged,
    unwrap_rows,
)
from skyledger.llm.text import bind, has_word, split_into_lines

# Boilerplate is often a single short line, so every repeated run qualifies by default.
MIN_LINES = 1
# Only applies when min_lines > 1: a run with at least this many characters qualifies regardless of its line count.
MIN_CHARS = 50


def _find_repeated_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return each document's ``lines`` that occur more than once in the corpus, in order, with ids and lengths."""
    lines = staged(
        keyed_docs.select(
            *KEY_COLUMNS,
            F.posexplode(F.filter(split_into_lines("row.text"), has_word)).alias(
                "at", "line"
            ),
        ).select(
            *POSITION_COLUMNS, *content_hash("line"), F.length("line").alias("chars")
        )
    )
    line_ids = with_sparse_rank(
        lines.groupBy("high", "low").count().filter(F.col("count") > 1).drop("count"),
        "high",
        "low",
    )
    line = F.struct("at", F.col("rank").alias("line_id"), "chars")
    return (
        lines.join(line_ids, ["high", "low"])
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(line)).alias("lines"))
    )


def _find_candidate_segments(
    repeated_lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return contiguous segments ``[at, end)`` long enough for a qualifying run, with ``line_ids`` and ``chars``."""
    lines, segment = F.col("lines"), F.col("stretch")

    def is_boundary(index: Column) -> Column:
        return ~F.get(lines, index)["at"].eqNullSafe(F.get(lines, index - 1)["at"] + 1)

    def split_segments(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, F.size(boundaries))
        return F.transform(
            ends, lambda end, i: F.slice(lines, boundaries[i] + 1, end - boundaries[i])
        )

    start, length = segment[0]["at"], F.size(segment)
    return staged(
        repeated_lines.withColumn(
            "stretch",
            F.explode(
                bind(
                    F.filter(F.sequence(F.lit(0), F.size(lines)), is_boundary),
                    split_segments,
                )
            ),
        )
        .filter(
            (length >= min_lines)
            | (
                F.aggregate(segment["chars"], F.lit(0), lambda acc, x: acc + x)
                >= min_chars
            )
        )
        .withColumns(
            {
                "at": start,
                "end": start + length,
                "line_ids": segment["line_id"],
                "chars": segment["chars"],
            }
        )
        .drop("lines", "stretch")
    )


def _find_shared_lines(
    segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return lines that occur more than once in the segments.

    ``min_depth`` is the number of lines that a run starting at that line needs in order to qualify.
    """

    def build_line_struct(line_id: Column, index: Column) -> Column:
        cumulative_chars = accumulate(
            F.get("chars", index + offset) for offset in range(min_lines - 1)
        )
        qualifying_depths = [
            F.when(chars >= min_chars, depth)
            for depth, chars in enumerate(cumulative_chars, 1)
        ]
        min_depth = F.coalesce(*qualifying_depths, F.lit(min_lines))
        return F.struct(
            (F.col("at") + index).alias("at"),
            line_id.alias("line_id"),
            min_depth.alias("min_depth"),
        )

    lines = segments.select(
        *KEY_COLUMNS, F.inline(F.transform("line_ids", build_line_struct))
    )
    line_counts = lines.groupBy("line_id").agg(
        F.count("*").alias("times"),
        *(F.min(name).alias(name) for name in POSITION_COLUMNS),
    )
    # Join on position rather than line id so that very common lines do not cause skew.
    return lines.join(
        line_counts.filter(F.col("times") == 1).select(*POSITION_COLUMNS),
        POSITION_COLUMNS,
        "left_anti",
    )


def _find_later_occurrences(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the runs ``[at, end)`` that have an earlier occurrence in the same LCP interval."""
    start_flags = {
        f"opened_{depth}": (F.col("lcp") < depth).cast("int")
        for depth in range(1, min_lines + 1)
    }
    interval_ids = F.array(
        *(F.col(name) + is_start for name, is_start in start_flags.items())
    )
    depth = F.col("depth")
    position = F.struct(*POSITION_COLUMNS)
    occurrences = staged(
        with_exclusive_prefix_sums(suffixes, ["index"], **start_flags)
        .withColumn("depth", F.explode(F.sequence("min_depth", F.lit(min_lines))))
        .filter(depth <= F.col("length"))
        .select(
            *POSITION_COLUMNS, "lcp", depth, interval_ids[depth - 1].alias("interval")
        )
    )
    repeated_runs = (
        occurrences.groupBy("depth", "interval")
        .agg(
            F.min(position).alias("earliest"),
            F.min(F.when(F.col("lcp") >= depth, F.col("lcp"))).alias("lines"),
        )
        .filter(F.col("lines").isNotNull())
    )
    duplicates = occurrences.join(staged(repeated_runs), ["depth", "interval"]).filter(
        position > F.col("earliest")
    )
    return duplicates.select(
        *POSITION_COLUMNS, (F.col("at") + F.col("lines")).cast("int").alias("end")
    )


def _find_repeated_runs(
    keyed_docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return runs ``[at, end)`` that together cover all lines to remove."""
    segments = _find_candidate_segments(
        _find_repeated_lines(keyed_docs), min_lines, min_chars
    )
    earliest = F.min(F.struct(*POSITION_COLUMNS)).alias("earliest")
    distinct_segments = staged(
        segments.groupBy("line_ids", "chars")
        .agg(earliest)
        .select("earliest.*", "line_ids", "chars")
    )
    suffixes = staged(
        with_lcp(
            suffix_array(_find_shared_lines(distinct_segments, min_lines, min_chars))
        )
    )
    duplicate_segments = segments.select(*POSITION_COLUMNS, "end").join(
        distinct_segments.select(*POSITION_COLUMNS), POSITION_COLUMNS, "left_anti"
    )
    return _find_later_occurrences(suffixes, min_lines).unionByName(duplicate_segments)


def _collect_deleted_indices(duplicate_runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping runs into a ``deleted`` array of distinct line indices."""
    preceding_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("at", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.withColumn(
            "first_new", F.greatest("at", F.max("end").over(preceding_window))
        )
        .filter(F.col("first_new") < F.col("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.flatten(F.collect_list(F.sequence("first_new", F.col("end") - 1))).alias(
                "deleted"
            )
        )
    )


def _remove_lines(lines: Column, deleted_indices: Column) -> Column:
    """Rebuild the text without the lines at ``deleted_indices``. These indices count only lines containing a word."""
    all_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    word_line_indices = F.filter(all_indices, lambda i: has_word(lines[i]))
    indices_to_drop = bind(
        word_line_indices,
        lambda indices: F.transform(deleted_indices, lambda i: indices[i]),
    )
    return F.array_join(
        F.transform(F.array_except(all_indices, indices_to_drop), lambda i: lines[i]),
        "\n",
    )


def _apply_line_dedup(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text`` and the number of ``removed`` lines."""
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    keyed_docs = with_row_key(docs)
    text = F.col("row.text")
    deleted_indices = F.col("deleted")
    deduped_text = bind(
        split_into_lines(text), lambda lines: _remove_lines(lines, deleted_indices)
    )
    # Staging forces a new shuffle of the deletions, so Spark can split a join skewed by a heavily duplicated row.
    # The index arrays are unbounded in size, so use a sort-merge join and never broadcast them.
    deletions = staged(
        _collect_deleted_indices(_find_repeated_runs(keyed_docs, min_lines, min_chars))
    ).hint("merge")
    return keyed_docs.join(deletions, KEY_COLUMNS, "left").select(
        "row",
        F.when(deleted_indices.isNull(), text).otherwise(deduped_text).alias("text"),
        F.coalesce(F.array_size(deleted_indices), F.lit(0))
        .cast("long")
        .alias("removed"),
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return every row with duplicate lines removed from ``text``, adding ``n_lines`` and ``n_removed_lines``.

    A line is removed if it belongs to a run that also starts earlier, in the same document or one with a smaller id.
    By default, every repeated run qualifies regardless of length or frequency. Raising ``min_lines`` keeps runs that
    are below both ``min_lines`` and ``min_chars``. Runs are matched against the original input and never span
    documents. Lines without words are neither counted nor removed, and do not interrupt a run.

    Null or empty text is unchanged, and a text with all its lines removed contains no words. Null ids sort last, and
    ties on id are broken by a row hash. Identical rows are treated as one document and get the same result. The two
    counts overwrite existing columns of the same name, and empty input returns no rows.
    """
    deduped = _apply_line_dedup(docs, min_lines, min_chars)
    n_lines = F.size(F.filter(split_into_lines("row.text"), has_word)).cast("long")
    return unwrap_rows(
        deduped, text=F.col("text"), n_lines=n_lines, n_removed_lines=F.col("removed")
    )


def strip_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but omit the count columns and drop rows whose lines were all removed."""
    deduped = _apply_line_dedup(docs, min_lines, min_chars)
    return unwrap_rows(
        deduped.filter((F.col("removed") == 0) | has_word(F.col("text"))),
        text=F.col("text"),
    )
