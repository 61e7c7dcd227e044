"""Read corpus tables from a data directory and locate vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.frames import repartition_if_small


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str, partition_key: str
) -> DataFrame:
    """Read a table by name. A single small file is repartitioned by `partition_key` to avoid running as one task."""
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    return (
        repartition_if_small(df, path, by=partition_key)
        if len(df.inputFiles()) == 1
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_corpus_table(spark, data_dir, "documents", "doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: `doc_id`, `quality` and `toxic` for a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in `tokenizer_dir` (default: $TOKENIZER_DIR). Executors do not need access to it."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return Path(directory, filename)
