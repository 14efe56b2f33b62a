import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm import tables
from skyledger.llm.batches import split_words, iter_text_chunks
from skyledger.llm.ordering import with_exclusive_prefix_sums
from tests.compare import get_explain_plan, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_sorted_tuples,
)


def test_prefix_sums_span_multiple_partitions(spark, many_partitions):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("n"))
    prefix_sums_df = with_exclusive_prefix_sums(
        df, ["n"], rows_before=F.lit(1), sum_before=F.col("n")
    )
    assert values(prefix_sums_df, "n", "rows_before", "sum_before") == [
        (n, n, n * (n - 1) // 2) for n in range(1000)
    ]
    assert "SinglePartition" not in get_explain_plan(prefix_sums_df)


def test_row_wrapping_round_trips(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    restored_df = tables.unwrap_rows(tables.with_row_key(documents_df))
    assert restored_df.columns == documents_df.columns
    assert collect_sorted_tuples(restored_df) == collect_sorted_tuples(documents_df)


def test_explode_copies_distributes_one_row_across_partitions(spark, many_partitions):
    copy_counts_df = spark.sql("SELECT 1L AS doc, 2L AS digest, 45001L AS copies")
    copies_df = tables.explode_copies(copy_counts_df).withColumn(
        "task", F.spark_partition_id()
    )
    assert values(copies_df, "copy") == list(range(45_001))
    assert len(set(values(copies_df, "task"))) > 1


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    for num_rows, expected_join in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        assert expected_join in get_explain_plan(
            spark.range(99).join(tables.broadcast_if_small(spark.range(num_rows)), "id")
        )


def test_text_chunks_preserve_rows_and_limit_size():
    texts = [None, "", *["x" * 10] * 30, "y" * 500, "z"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], 50)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 50 for chunk in chunks)


def test_splits_words_on_ascii_whitespace_only():
    texts = [text for _, text in make_edge_case_rows()]
    words, word_counts = split_words(pa.array(texts))
    expected = [(text or "").encode().split() for text in texts]
    assert word_counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.to_pylist() == [
        word.decode() for doc_words in expected for word in doc_words
    ]
