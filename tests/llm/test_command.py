"""Tests for the corpus job CLI."""

from airtally.llm.__main__ import main


def test_cli_writes_job_output(spark, corpus_dir, corpus_texts, tmp_path):
    main(["exact_copies", corpus_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(corpus_texts)
