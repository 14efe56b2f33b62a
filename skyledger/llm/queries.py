"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    url_filter,
)
from skyledger.llm.substring_dedup import dedup_substrings
from skyledger.llm.threshold_search import quantise_vector, find_top_inner_products
from skyledger.session import repartition_across_cores
from skyledger.sources.inputs import read_input

DOCUMENTS_TABLE = "documents"
LABELS_TABLE = "labels"
PAGES_TABLE = "pages"
EMBEDDINGS_TABLE = "embeddings"

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = packing.PackingConfig(end_id=2, length=4096)
FOLDS, HELD_OUT_FOLD = 7, 2
SHARDS = 40
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def get_tokenizer_path() -> str:
    """Return the path to the production tokenizer in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def build_quality_rules_from_labels(
    docs_df: DataFrame, data_dir: str
) -> quality.QualityRules:
    """Build the default quality rules, using documents labelled good and not flagged toxic as the trusted set."""
    labels_df = read_input(docs_df.sparkSession, data_dir, LABELS_TABLE)
    trusted_df = labels_df.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return quality.QualityRules(quality.fit_ngram_ratio(docs_df, trusted_df))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a document sampling schedule that weights the sources almost equally, with one row per draw."""
    return mixing.build_mixing_schedule(read_input(spark, data_dir, DOCUMENTS_TABLE))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.assign_simhash_groups(
        repartition_across_cores(read_input(spark, data_dir, DOCUMENTS_TABLE))
    )


def recurrent_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and unigram models trained on six of seven folds."""
    docs_df = repartition_across_cores(read_input(spark, data_dir, DOCUMENTS_TABLE))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language_model.fit_language_model(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return packing.pack_documents(
        read_input(spark, data_dir, DOCUMENTS_TABLE),
        get_tokenizer_path(),
        PACKING_CONFIG,
    ).drop("ids")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a hash of the remaining text."""
    return dedup_substrings(read_input(spark, data_dir, DOCUMENTS_TABLE)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and whether it is allowed. Unmatched pages are allowed."""
    pages_df = read_input(spark, data_dir, PAGES_TABLE).select("page_id", "url")
    return url_filter.evaluate_url_rules(
        pages_df, url_filter.create_rule_table(spark, URL_RULES)
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and return each text with its original and removed line counts."""
    return line_dedup.dedup_lines(
        read_input(spark, data_dir, DOCUMENTS_TABLE).select("doc_id", "text")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product after quantisation."""
    embeddings_df = read_input(spark, data_dir, EMBEDDINGS_TABLE)
    vectors_df = embeddings_df.select(
        "vec_id", quantise_vector("embedding", VECTOR_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 size-balanced shards, co-locating identical texts."""
    assignments_df = sharding.assign_shards(
        read_input(spark, data_dir, DOCUMENTS_TABLE), SHARDS
    )
    # grown_shard is null because only a key-based strategy can predict where a row moves when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, n-gram log ratio and whether it passes the quality filter."""
    docs_df = read_input(spark, data_dir, DOCUMENTS_TABLE).select("doc_id", "text")
    evaluated_df = quality.evaluate_quality(
        docs_df, build_quality_rules_from_labels(docs_df, data_dir)
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "log_ratio"
    )
