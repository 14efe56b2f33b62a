import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.definitions import load_sql_definition
from skyledger.llm import queries
from skyledger.llm.quality import (
    NGRAM_KINDS,
    NgramRatio,
    QualityRules,
    fit_ngram_ratio,
    evaluate_quality,
    filter_by_quality,
)
from tests.compare import assert_df_equal, get_explain_plan, run_sql, values
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_reference_and_determine_result_without_trusted_documents(spark):
    unique_words = " ".join(f"u{n}" for n in range(30))
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c d",
        "x\n\n \nx\nx\r\n<#>",
        f"{unique_words} {'r ' * 30}",
        f"{unique_words} {'r ' * 31}",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                generate_text(1, 49),
                generate_text(1, 50),
                generate_text(2, 200_000, 150),
            ]
        ),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("KEPT", F.lit("replaced"))
    evaluated_df = evaluate_quality(
        docs_df, QualityRules(fit_ngram_ratio(docs_df, docs_df.limit(0)))
    )
    expected = [
        (doc_id, *reference_metrics(text), not reference_metrics(text)[-1])
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        evaluated_df, "doc_id", *METRIC_COLUMNS, "kept"
    ) == sort_rows(expected)


def test_partial_hash_collisions_are_not_counted_as_repeats(spark):
    first_words = ["w37238", "w116728"]
    low_bits_df = spark.range(1).select(
        *(
            F.shiftleft(F.xxhash64(*map(F.lit, [word, "b", "c"])), 32)
            for word in first_words
        )
    )
    assert len(set(low_bits_df.first())) == 1
    docs_df = make_documents_df(
        spark, [(1, " ".join(f"{word} b c" for word in first_words))]
    )
    neutral_ratio = NgramRatio([[0.0] for _ in NGRAM_KINDS])
    assert values(
        evaluate_quality(docs_df, QualityRules(neutral_ratio)), "n_repeat_words"
    ) == [0]


def test_log_ratio_matches_unhashed_ngram_reference(spark):
    rows = [
        (1, "the cat sat"),
        (2, "the cat ran off"),
        (3, "buy now buy now"),
        (3, "buy now buy now"),
        (4, None),
    ]

    def extract_ngrams(text):
        words = split_words(text)
        return [*words, *zip(["", *words], words), *((word[-2:],) for word in words)]

    target_counts = Counter(
        ngram for doc_id, text in rows if doc_id < 3 for ngram in extract_ngrams(text)
    )
    corpus_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    scale = target_counts.total() / corpus_counts.total()
    expected = [
        sum(
            math.log(
                (target_counts[ngram] + 0.5) / (corpus_counts[ngram] * scale + 0.5)
            )
            for ngram in extract_ngrams(text)
        )
        / max(len(extract_ngrams(text)), 1)
        for _, text in rows
    ]
    docs_df = make_documents_df(spark, rows)
    ratio = fit_ngram_ratio(docs_df, docs_df.filter("doc_id < 3"), smoothing=0.5)
    actual = values(
        evaluate_quality(docs_df, QualityRules(ratio)), "doc_id", "log_ratio"
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-5)


def test_filter_preserves_columns_and_avoids_shuffle(spark, tmp_path):
    # Synthetic low-quality documents: prose with symbols appended to each word.
    noisy_rows = [
        (doc_id, generate_text(doc_id, 200).replace(" ", "### "))
        for doc_id in range(40, 45)
    ]
    make_documents_df(
        spark,
        [*((doc_id, generate_text(doc_id, 200)) for doc_id in range(40)), *noisy_rows],
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    filtered_df = filter_by_quality(
        docs_df, QualityRules(fit_ngram_ratio(docs_df, docs_df.filter("doc_id < 20")))
    )
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == list(range(40))
    assert "Exchange" not in get_explain_plan(filtered_df)


def test_predictions_match_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    rules = QualityRules(
        fit_ngram_ratio(docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0"))
    )
    evaluated_df = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    assert set(values(evaluated_df, "quality", "kept")) == {(0, False), (1, True)}


def test_corpus_metrics_match_sql_definition(spark, data_dir):
    metrics_df = queries.quality_verdicts(spark, data_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_df_equal(
        metrics_df, run_sql(data_dir, load_sql_definition("text_statistics"))
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        evaluate_quality(
            docs_df, QualityRules(fit_ngram_ratio(docs_df, docs_df))
        ).count()
        == 0
    )
