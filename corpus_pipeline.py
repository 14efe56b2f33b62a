"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared checkpoint
directory, so losing an executor only requires recomputing part of one stage. Every stage except the last preserves its
input columns, and empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import line_dedup, mixing, packing, quality, queries, simhash
from skyledger.llm.tables import staged
from skyledger.sources.inputs import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Duplicate rows get the same verdict."""
    return quality.filter_by_quality(
        docs, queries.build_quality_rules_from_labels(docs, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first; drop documents that lose every line and recompute ``n_chars``."""
    return line_dedup.strip_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the lowest id. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources (including null) at the same token count by downsampling large and upsampling small ones."""
    return mixing.mix_sources(docs, position=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence pieces with their token ids. Duplicate rows are all packed; null counts as empty."""
    return packing.pack_documents(
        docs, queries.get_tokenizer_path(), queries.PACKING_CONFIG
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_input(spark, sf_dir, queries.DOCUMENTS_TABLE)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
