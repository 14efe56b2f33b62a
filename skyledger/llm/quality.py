"""Quality filtering by plain text statistics and a hashed n-gram likelihood ratio, in built-in functions alone.

Two multinomials over hashed n-grams are counted in one scan: that of trusted documents and that of the whole corpus.
A second scan gives each document the mean log ratio of its n-grams. Text like the trusted scores about zero, and text
made of n-grams that the trusted lack scores far below. Only bucket counts are shuffled, never texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tables import array_literal, hash_sample, unwrap_rows
from skyledger.llm.text import (
    bind,
    has_word,
    split_into_lines,
    null_to_empty,
    split_into_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
# The n-grams counted at each word. Every kind has buckets of its own.
NGRAM_KINDS = ("word", "word pair", "last two characters")

_START_BITS = 32


@dataclass(frozen=True)
class NgramRatio:
    """For each kind of n-gram and each bucket, the natural log of its trusted over its corpus probability."""

    log_ratios: list[list[float]]

    def mean_over(self, words: Column) -> Column:
        """The mean log ratio of all n-grams of these words, or 0 without any."""
        tables = [array_literal(table, "array<double>") for table in self.log_ratios]

        def add(total: Column, pair: Column) -> Column:
            buckets = _hash_ngrams_to_buckets(pair, len(self.log_ratios[0]))
            return sum((table[bucket] for table, bucket in zip(tables, buckets)), total)

        return (
            F.aggregate(_build_bigrams(words), F.lit(0.0), add)
            / F.greatest(F.size(words), F.lit(1))
            / len(tables)
        )


def _build_bigrams(words: Column) -> Column:
    previous = F.slice(F.concat(F.array(F.lit("")), words), 1, F.size(words))
    return F.arrays_zip(previous.alias("previous"), words.alias("word"))


def _hash_ngrams_to_buckets(pair: Column, buckets: int) -> list[Column]:
    word = pair["word"]
    hashes = (
        F.hash(word),
        F.hash(pair["previous"], word),
        F.hash(F.substring(word, -2, 2)),
    )
    return [F.pmod(value, F.lit(buckets)) for value in hashes]


def fit_ngram_ratio(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    smoothing: float = 10.0,
    most_trusted: int = 500_000,
) -> NgramRatio:
    """Compare the documents whose ``doc_id`` is in ``trusted`` with all documents.

    The target is fitted on at most ``most_trusted`` ids, chosen by hash, which bounds their broadcast. The
    corpus side counts every row, repeats included. Its counts are scaled to the target's size before ``smoothing``
    is added to both, so a bucket with little evidence has a ratio near 1. Without trusted words every ratio is 1.
    """
    if buckets < 1 or smoothing <= 0:
        raise ValueError("buckets and smoothing must be positive")
    target = hash_sample(trusted.select("doc_id").distinct(), "doc_id", most_trusted)
    cells = [
        bucket + kind * buckets
        for kind, bucket in enumerate(_hash_ngrams_to_buckets(F.col("pair"), buckets))
    ]
    counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(target.withColumn("trusted", F.lit(True))), "doc_id", "left")
        .select("trusted", split_into_words("text").alias("words"))
        .select("trusted", F.explode(_build_bigrams(F.col("words"))).alias("pair"))
        .select("trusted", F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell")
        .agg(F.count("trusted").alias("in_target"), F.count("*").alias("in_corpus"))
        .collect()
    )
    scale = sum(row.in_target for row in counts) / max(
        1, sum(row.in_corpus for row in counts)
    )
    log_ratios = [[0.0] * buckets for _ in NGRAM_KINDS]
    for cell, in_target, in_corpus in counts:
        kind, bucket = divmod(cell, buckets)
        log_ratios[kind][bucket] = round(
            math.log((in_target + smoothing) / (in_corpus * scale + smoothing)), 6
        )
    return NgramRatio(log_ratios)


def _find_duplicates(items: Column, content: Callable[[Column], Column]) -> Column:
    """The items whose content, by which they sort, occurs twice or more. A long array costs n log n."""

    def like_a_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: content(item).isin(
                *(content(F.get(ordered, at + step)) for step in (-1, 1))
            ),
        )

    return bind(F.sort_array(items), like_a_neighbour)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Windows are first sorted as plain numbers, half hash and half start. Their words then confirm each repeat."""

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def as_number(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _START_BITS).bitwiseOR(start)

    def spelled_out(number: Column) -> Column:
        start = number.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = F.transform(
        F.sequence(F.lit(0).cast("long"), F.size(words) - 3), as_number
    )
    suspects = _find_duplicates(
        numbers, lambda number: F.shiftright(number, _START_BITS)
    )
    starts = _find_duplicates(
        F.transform(suspects, spelled_out), lambda suspect: suspect["words"]
    )["start"]
    covered = F.array_distinct(
        F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
    )
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0)


def _compute_text_stats(text: Column, words: Column) -> list[Column]:
    lines = F.filter(split_into_lines(text), has_word)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }
    return [count.cast("long").alias(name) for name, count in counts.items()]


@dataclass(frozen=True)
class QualityRules:
    """What a document needs to be kept.

    At the default ``min_log_ratio``, its typical n-gram is at least 0.7 times as likely in trusted text as overall.
    """

    ratio: NgramRatio
    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.35


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = null_to_empty("row.text")
    measures = bind(
        split_into_words(text),
        lambda words: F.struct(
            *_compute_text_stats(text, words),
            rules.ratio.mean_over(words).alias("log_ratio"),
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        docs.select(F.struct("*").alias("row"))
        # A generator keeps a later filter from being rewritten into several copies of the measures.
        .select("row", F.inline(F.array(measures)))
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Every row with its measures and verdict, which replace columns of the same names.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters and ``SYMBOLS``. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, and ``n_repeat_words`` the words in 3-word windows that the text has
    more than once. ``base_failed`` marks short and repetitive texts; the others are ``kept`` if their ``log_ratio``
    reaches the threshold.

    Each row is judged by its whole text alone, whatever its id and however often it occurs. A null or empty text
    measures 0 throughout and fails. An empty table gives no rows.
    """
    judged = _apply_quality_rules(docs, rules)
    return unwrap_rows(
        judged, **{name: F.col(name) for name in judged.columns if name != "row"}
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with their own columns unchanged."""
    return unwrap_rows(_apply_quality_rules(docs, rules).filter("kept"))
