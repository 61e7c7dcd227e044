"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. Results are materialized as Parquet in the cluster's shared
folder, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from airtally.llm import exact_dedup, jobs, packing, simhash
from airtally.llm.columns import temp_column_name
from airtally.llm.pii import SpanClassifier
from airtally.llm.tables import read_documents
from airtally.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    score_col = temp_column_name("score")
    return (
        jobs.fit_quality_model(spark, sf_dir)
        .score(docs, score_col)
        .filter(col(score_col) >= jobs.MIN_QUALITY)
        .drop(score_col)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each connected component of SimHash matches."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its entity type and recompute `n_chars`."""
    return (
        SpanClassifier.fit(docs)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and sequence positions; `packing.assemble_sequences` concatenates them."""
    return packing.pack(jobs.build_training_chunks(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
