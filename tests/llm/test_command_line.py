"""Tests for running a job from the command line."""

from cupel.llm.__main__ import main
from tests.llm.support import create_documents_df
from tests.support import to_multiset


def test_job_reads_input_folder_and_writes_result(spark, tmp_path):
    create_documents_df(spark, [(7, "Too short.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_quality", str(tmp_path), f"{tmp_path}/result"])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert to_multiset(result_df.select("doc_id", "n_words", "kept")) == to_multiset(
        [(7, 2, False)]
    )
