"""Jobs that run each corpus operator on a full table in a data directory. Texts and token ids are output as digests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from airtally.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language_model,
    line_dedup,
    packing,
    simhash,
    warc,
)
from airtally.llm.capture_index import index_archives
from airtally.llm.columns import in_fold
from airtally.llm.pii import SpanClassifier
from airtally.llm.pii_spans import BASE_KINDS
from airtally.llm.quality import QualityModel
from airtally.llm.subwords import SubwordTokenizer
from airtally.llm.tables import (
    read_corpus_table,
    read_documents,
    read_labels,
    resolve_vocabulary_path,
)
from airtally.sources.scratch import create_unique_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MIN_QUALITY = 0.3
# Placeholder, because the pages table has no capture timestamp.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and summarise what remains of each document."""
    cleaned = line_dedup.drop_common_lines(
        read_documents(spark, data_dir), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to BPE token ids and decode it again."""
    vocabulary = byte_bpe.Vocabulary.read(
        resolve_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    )
    encoded = byte_bpe.encode(read_documents(spark, data_dir), vocabulary, verify=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one of five folds from training."""
    scored = fit_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _in_quality_test_fold().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and group, linking same-label vectors with cosine similarity >= 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings", "vec_id")
    return embedding_dedup.find_near_duplicate_vectors(
        vectors, embedding_dedup.SearchConfig(threshold=0.98)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and flag the one to keep in each group."""
    groups = exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with attention and unigram language models, holding out one of seven folds from training."""
    tokenizer = SubwordTokenizer(resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir))
    return language_model.score_texts(
        read_documents(spark, data_dir), in_fold(2, folds=7), tokenizer
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token training sequences and return each chunk's position."""
    return packing.pack(
        build_training_chunks(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, index the archives, and return each page's index record."""
    pages = read_corpus_table(spark, data_dir, "pages", "page_id")
    archives = warc.write_archives(
        pages,
        folder or create_unique_folder(spark, "warc"),
        lit(UNKNOWN_TIME),
        min_revisit_bytes=0,
    )
    return index_archives(archives).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document and count the rule-based matches of each kind."""
    docs = read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["base"])
    return (
        SpanClassifier.fit(docs)
        .find(docs)
        .select(
            "doc_id",
            *(_count_spans(base_spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            sha2(_format_spans(base_spans), 256).alias("base_sha256"),
            _format_spans(col("spans")).alias("spans"),
        )
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a classifier on the quality labels in `data_dir`. Its only metadata feature is floor(log2(`n_chars`))."""
    labels = (
        read_labels(spark, data_dir)
        .filter(~_in_quality_test_fold())
        .select("doc_id", col("quality").alias("label"))
    )
    return QualityModel.fit(
        read_documents(spark, data_dir), labels, metadata=[floor(log2("n_chars"))]
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of token ids that fit in one sequence, each with a checksum."""
    chunks = packing.chunk_documents(
        docs,
        SubwordTokenizer(resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)),
        END_ID,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _in_quality_test_fold() -> Column:
    return in_fold(0, folds=5)


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


JOBS = (
    common_line_removal,
    byte_pair_round_trip,
    near_copies,
    quality_scores,
    near_vectors,
    exact_copies,
    language_model_scores,
    packed_sequences,
    archive_round_trip,
    personal_data,
)
