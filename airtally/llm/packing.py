"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. Chunk lengths are aggregated into a histogram, `cutting_stock` plans
packing patterns for it, and each chunk is assigned to a sequence by its rank among chunks of the same length. Only the
histogram and the plan, both bounded by the sequence length, are held on the driver.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from airtally.llm.columns import temp_column_name, utf8
from airtally.llm.cutting_stock import Pattern, plan_bins
from airtally.llm.subwords import SubwordTokenizer
from airtally.llm.tasks import Columns, map_batches, slice_batches
from airtally.llm.token_ids import ID_TYPE, pack_token_ids
from airtally.llm.words import WORD_SLICE_BYTES, Words
from airtally.sources.frames import create_small_df
from airtally.sources.scratch import materialize

SEQUENCE_TOKENS = 4096


def chunk_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the ids into chunks of at most `sequence_tokens`.

    Each chunk has its `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens`, and its `ids`
    as little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only `end_id`. Null ids
    and duplicate rows get no special handling, and empty input returns no rows.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_document(encoded: bytes, doc_id: int | None) -> Iterator[tuple]:
        ids = np.frombuffer(encoded + pack_token_ids([end_id]), ID_TYPE)
        for start in range(0, len(ids), sequence_tokens):
            chunk = ids[start : start + sequence_tokens]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, WORD_SLICE_BYTES):
            texts, doc_ids = batch.columns
            documents = map(
                split_document,
                broadcast_tokenizer.value.encode(Words.of(texts)).to_pylist(),
                doc_ids.to_pylist(),
            )
            yield list(
                zip(
                    *(chunk for document in documents for chunk in document),
                    strict=True,
                )
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        docs.select(utf8(), col("doc_id").cast("long")), chunk_batches, schema
    )


def pack(
    chunks: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, length_classes: int = 256
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    For planning, lengths are rounded up to one of `length_classes`, which adds half a class width of padding per chunk
    on average. Chunks in a class are ranked by a hash, then by `doc_id` and `start`, with ties broken arbitrarily.
    Other columns are preserved and shuffled only once. Raises ValueError if a length is null or out of range.
    """
    spark = chunks.sparkSession
    row_id_col = temp_column_name("row")
    num_classes = min(length_classes, sequence_tokens)
    indexed_df = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "pieces")
    size_class = ceil(col("length") * num_classes / sequence_tokens)
    sizes_df = materialized_df.select(
        col(row_id_col).alias("row"),
        "doc_id",
        "start",
        "length",
        size_class.alias("size"),
    )
    histogram = dict(sizes_df.groupBy("size").count().collect())
    if not histogram.keys() <= set(range(1, num_classes + 1)):
        raise ValueError(f"every piece must have a length from 1 to {sequence_tokens}")
    slots_df = create_small_df(
        spark,
        list(_iter_slots(plan_bins(histogram, num_classes))),
        "size long, first_rank long, last_rank long, first_sequence long, per_sequence long",
    )
    sequence_index = expr("(rank - first_rank) DIV per_sequence")
    assigned_df = _rank_within_size(sizes_df, histogram).join(
        broadcast(slots_df), "size"
    )
    assigned_df = assigned_df.filter(
        col("rank").between(col("first_rank"), col("last_rank"))
    )
    assigned_df = assigned_df.withColumn(
        "sequence_id", col("first_sequence") + sequence_index
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    offsets_df = assigned_df.select(
        col("row").alias(row_id_col),
        "sequence_id",
        (cumulative_length - col("length")).alias("offset"),
    )
    return materialized_df.join(offsets_df, row_id_col).drop(row_id_col)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens` and its chunks' `offsets`, `doc_ids` and concatenated `ids`.

    The ids are padded to `sequence_tokens` unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    full_padding = lit(pack_token_ids([pad_id] * sequence_tokens))
    padding = substring(full_padding, 1, (pad_length * ID_TYPE.itemsize).cast("int"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        concat(ids, padding).alias("ids"),
    )


def _iter_slots(
    plan: Mapping[Pattern, int],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (size, first rank, last rank, first sequence id, chunks per sequence) for each size in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan.items():
        for size, per_sequence in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + num_sequences * per_sequence - 1, first_sequence, per_sequence
            next_rank[size] += num_sequences * per_sequence
        first_sequence += num_sequences


def _rank_within_size(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` per size class. A class of n chunks is split into sqrt(n) buckets to avoid skew."""
    counts_df = create_small_df(
        chunks.sparkSession, list(histogram.items()), "size long, pieces long"
    )
    bucket = pmod(xxhash64("doc_id", "start"), ceil(sqrt("pieces")))
    bucketed_df = (
        chunks.join(broadcast(counts_df), "size")
        .withColumn("bucket", bucket)
        .drop("pieces")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("bucket")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("size", "bucket")
        .count()
        .select("size", "bucket", bucket_offset.alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "row")
    )
    return bucketed_df.join(offsets_df, ["size", "bucket"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
