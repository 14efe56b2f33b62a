from skyledger.llm.__main__ import main


def test_writes_query_result_to_output_directory(spark, data_root, tmp_path):
    main(["quality_verdicts", f"{data_root}/sf0.001", f"{tmp_path}/verdicts"])
    documents_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == documents_df.count()
