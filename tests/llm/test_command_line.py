"""Tests for running the corpus jobs from the CLI. All texts outside the sample data are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import documents, collect_sorted, table
from tillworks.llm.__main__ import main
from tillworks.llm.queries import read_repartitioned_documents
from tillworks.llm.token_shards import read_token_shards


def test_jobs_write_output_and_refuse_to_overwrite(spark, tmp_path):
    def run_job(job: str) -> str:
        main([job, "--data", str(tmp_path), "--output", str(tmp_path / job)])
        return str(tmp_path / job)

    documents(spark, {1: "the answer", 2: "a question"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [(7, "The answer!")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert collect_sorted(
        spark.read.parquet(run_job("contamination")), "doc_id", "n_hit"
    ) == [(1, 2), (2, 0)]
    assert collect_sorted(spark.read.parquet(run_job("drop_contaminated"))) == [
        (2, "a question")
    ]
    assert collect_sorted(
        read_token_shards(spark, run_job("token_files")), "doc_id", "start"
    ) == [(1, 0), (2, 3)]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_job("token_files")


def test_single_documents_file_is_repartitioned(spark, data_root):
    num_partitions = (
        read_repartitioned_documents(spark, data_root / "sf0.1")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions >= min(4, spark.sparkContext.defaultParallelism)
