"""Score texts with a causal self-attention model trained on the corpus itself."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from airtally.llm.attention import Architecture, AttentionModel
from airtally.llm.columns import utf8
from airtally.llm.learning import repartition_by_shard, sum_weight_deltas
from airtally.llm.subwords import SubwordTokenizer
from airtally.llm.tasks import Columns, map_batches, slice_batches
from airtally.llm.token_ids import ID_TYPE
from airtally.llm.word_counts import LOOKUP_SCHEMA, WordCounts, look_up_frequent_words
from airtally.llm.words import WORD_SLICE_BYTES, Words
from airtally.operators.skew import BusyKeys
from airtally.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for data-parallel training on all training texts, in shards of about `shard_tokens` subwords.

    The model is warmed up on the first shard only, for about `warm_up_tokens` and at most `max_warm_up_epochs`, so that
    all shards start from a shared representation. Each shard then trains for one epoch; counts are summed and the other
    weights averaged. `max_frequent_words` limits the broadcast part of the word counts and does not affect results.
    """

    shape: Architecture = Architecture()
    shard_tokens: int = 4_000_000
    warm_up_tokens: int = 4_000_000
    max_warm_up_epochs: int = 5
    rate: float = 0.3
    max_frequent_words: int = 500_000
    seed: int = 7


def score_texts(
    docs: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig | None = None,
) -> DataFrame:
    """Train on all rows that are not `held_out`, then score every row.

    The result has `doc_id`, `held_out`, the model's log10 probability of the whole text as `score`, and a word unigram
    baseline: `n_tokens`, of which `n_known` occur among the `train_tokens`, and the add-one smoothed `base_score`.

    Null or empty text is scored as just the end token, and long text is scored window by window. A null `held_out` is
    treated as false. Duplicate rows and null ids are trained on and scored like any other row. With no training rows
    all subwords are equally likely, and empty input returns no rows.
    """
    config = config or TrainingConfig()
    held_out = coalesce(held_out, lit(False))
    id_type = np.min_scalar_type(tokenizer.size)
    shape = config.shape
    word_counts = WordCounts.of(docs.filter(~held_out), config.max_frequent_words)
    texts = materialize(
        _tokenized(docs, held_out, tokenizer, word_counts, id_type), "subwords"
    )
    weights = _fit(texts.filter("NOT held_out"), tokenizer.size, id_type, config)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = AttentionModel(broadcast_weights.value, shape)
        for batch in slice_batches(batches):
            yield *batch.columns[1:], model.log10_probabilities(
                _unpack_ids(batch["ids"], id_type)
            )

    schema = "row long, doc_id long, held_out boolean, score double"
    scored = map_batches(
        texts.select("ids", "row", "doc_id", "held_out"), score_batches, schema
    )
    return scored.join(word_counts.complete(texts), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def assign_shards(texts: DataFrame, num_shards: int) -> DataFrame:
    """Return each text's `ids`, `shard` and sort `order` within the shard, based on a hash of its id and content.

    Duplicates with a hot or null id would all land in one shard, so their hash is salted with the unique `row`.
    """
    is_hot_key = BusyKeys.of(texts, ["doc_id"]).test
    order = xxhash64(
        "doc_id",
        "ids",
        col("row") if is_hot_key is None else when(is_hot_key, col("row")),
    )
    return texts.select(
        "ids", order.alias("order"), pmod(order, lit(num_shards)).alias("shard")
    )


def _tokenized(
    docs: DataFrame,
    held_out: Column,
    subword_tokenizer: SubwordTokenizer,
    word_counts: WordCounts,
    id_type: np.dtype,
) -> DataFrame:
    """Compute each text's subword `ids` and word lookups. `row` is a stable unique id only after materialization."""
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (subword_tokenizer, word_counts.frequent)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer, frequent = broadcast_lookups.value
        for batch in slice_batches(batches, WORD_SLICE_BYTES):
            words = Words.of(batch.column(0), lower=True)
            ids = [
                seq.astype(id_type)
                for seq in _unpack_ids(tokenizer.encode(words), ID_TYPE)
            ]
            yield *batch.columns[1:], [seq.tobytes() for seq in ids], list(
                map(len, ids)
            ), *look_up_frequent_words(words, frequent)

    inputs = docs.select(utf8(), col("doc_id").cast("long"), held_out)
    texts = map_batches(
        inputs,
        tokenize_batches,
        f"doc_id long, held_out boolean, ids binary, n_ids long, {LOOKUP_SCHEMA}",
    )
    return texts.withColumn("row", monotonically_increasing_id())


def _fit(
    texts: DataFrame, vocab_size: int, id_type: np.dtype, config: TrainingConfig
) -> np.ndarray:
    weights = AttentionModel.untrained(vocab_size, config.shape, config.seed).weights
    num_tokens = texts.agg(F.sum(greatest("n_ids", lit(config.shape.window)))).first()[
        0
    ]
    if not num_tokens:
        return weights
    num_shards = math.ceil(num_tokens / config.shard_tokens)
    sharded = assign_shards(texts, num_shards)
    train_fn = partial(_train_shard, config.shape, id_type)
    epochs = min(
        max(round(config.warm_up_tokens * num_shards / num_tokens), 1),
        config.max_warm_up_epochs,
    )
    warm_up_fn = partial(train_fn, rate=config.rate, epochs=epochs, forget_every=25)
    weights = weights + sum_weight_deltas(
        sharded.filter("shard = 0"), weights, warm_up_fn
    )
    partitioned = repartition_by_shard(sharded, num_shards)
    delta = AttentionModel(
        sum_weight_deltas(
            partitioned, weights, partial(train_fn, rate=config.rate / 3)
        ),
        config.shape,
    )
    delta.embeddings /= num_shards
    delta.layer /= num_shards
    return weights + delta.weights


def _train_shard(
    shape: Architecture,
    id_type: np.dtype,
    weights: np.ndarray,
    shard: pa.Table,
    **schedule,
) -> None:
    AttentionModel(weights, shape).train(_unpack_ids(shard["ids"], id_type), **schedule)


def _unpack_ids(
    packed: pa.Array | pa.ChunkedArray, id_type: np.dtype
) -> list[np.ndarray]:
    return [np.frombuffer(ids, id_type) for ids in packed.to_pylist()]
