"""Write web pages to WARC archives with deduplicated payloads, and read the archives back.

Tasks open the archives through PyArrow, so the directory must be on a mount or in a store that PyArrow can access.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_seconds,
    unhex,
    when,
)

from airtally.llm.bloom import BloomFilter
from airtally.llm.columns import utf8
from airtally.llm.joins import join_salted
from airtally.llm.tasks import SLICE_BYTES, Columns, map_batches, slice_batches
from airtally.llm.warc_records import Capture, Page, encode_record, read_captures
from airtally.operators.skew import shuffle_parallelism
from airtally.sources import files
from airtally.sources.scratch import materialize

ARCHIVE_BYTES = 256 * 2**20
CAPTURE_SCHEMA = (
    "page_id long, url string, captured_at timestamp, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, offset long, length long"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return each archive's `path` and `records`.

    Duplicate payloads of at least `min_revisit_bytes` are stored once: the page with the smallest id is a response and
    the rest are revisits. Only candidate duplicates are shuffled. Each archive is renamed into place once complete. The
    result excludes archives left by failed tasks, so use the returned paths instead of listing the directory.

    Null html becomes an empty payload, a null URL `about:blank` and a null timestamp the epoch. Each page is one record
    regardless of size. Null ids sort last, and rows tied for the smallest id are all responses. Other columns are
    ignored, and an empty input writes no archives.
    """
    spark = pages_df.sparkSession
    timestamp = coalesce(captured_at.cast("timestamp"), timestamp_seconds(lit(0)))
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        "url",
        timestamp.alias("captured_at"),
    )
    hashed_df = pages_df.select(utf8("html").alias("payload"), page.alias("page"))
    hashed_df = hashed_df.withColumn("digest", unhex(sha2("payload", 256)))
    files.make_dirs(spark, output_dir)
    fs, hadoop_path = files.get_fs_and_path(spark, output_dir)
    uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()
    records_df = _with_revisit_targets(hashed_df, min_revisit_bytes)
    archives_df = map_batches(
        records_df,
        lambda batches: _write(batches, uri, archive_bytes),
        "path string, records long",
    )
    return materialize(archives_df, "archives")


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read every capture from the archives listed in the `path` column. `payload` is null for revisits."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for path, captures in iter_archives(batches):
            rows, size = [], 0
            for capture in captures:
                rows.append((path, *capture))
                if (size := size + capture.length) > SLICE_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, size = [], 0
            if rows:
                yield list(zip(*rows, strict=True))

    return map_batches(
        repartition_archives(archives_df),
        read_partition,
        f"path string, {CAPTURE_SCHEMA}, payload binary",
    )


def repartition_archives(archives_df: DataFrame) -> DataFrame:
    """Repartition archive paths across tasks, since each row is tiny but expensive to process."""
    return archives_df.select("path").repartition(
        shuffle_parallelism(archives_df.sparkSession), "path"
    )


def iter_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[Capture]]]:
    """Yield each archive's `path` and an iterator over its captures. Runs inside a task."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_stream(
            fs_path, compression=None, buffer_size=2**20
        ) as archive:
            yield path, read_captures(archive)


def _with_revisit_targets(hashed_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return `payload`, `page` and `original`, which is the page a revisit refers to, or null for a response."""
    first_page = F.min(struct(isnull("page.page_id"), "page"))["page"]
    eligible_df = hashed_df.filter(octet_length("payload") >= min_revisit_bytes)
    digests_df = eligible_df.groupBy("digest").agg(
        first_page.alias("original"), count("*").alias("copies")
    )
    duplicates_df = materialize(digests_df.filter("copies > 1"), "repeated-payloads")
    unique_df, candidates_df = BloomFilter.of_keys(duplicates_df, "digest").split(
        hashed_df, "digest"
    )
    df = join_salted(
        candidates_df, duplicates_df, "digest", "copies", "page"
    ).unionByName(unique_df, allowMissingColumns=True)
    is_revisit = ~col("original.page_id").eqNullSafe(col("page.page_id"))
    return df.select(
        "payload", "page", when(is_revisit, col("original")).alias("original")
    )


def _write(
    batches: Iterator[pa.RecordBatch], output_uri: str, archive_bytes: int
) -> Iterator[Columns]:
    """Write a partition to archives named by content hash, so a retried task usually rewrites the same files."""
    fs, output_dir = _resolve_filesystem(output_uri)
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    records = (
        encode_record(
            Page(**row["page"]),
            row["payload"],
            row["original"] and Page(**row["original"]),
        )
        for row in rows
    )
    for first_record in records:
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha256()
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                content_hash.update(record)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
        filename = f"pages-{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield [f"{output_uri}/{filename}"], [record_count]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's `s3a` scheme to `s3`."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
