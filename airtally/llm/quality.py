"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from airtally.llm import factorisation
from airtally.llm.columns import utf8
from airtally.llm.learning import Adagrad, sigmoid, sum_weight_deltas
from airtally.llm.quality_features import NUM_FEATURES, featurise
from airtally.llm.tasks import Columns, with_computed_columns
from airtally.sources.scratch import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to `max_examples` labelled documents are sampled, by smallest id hash.

    The sample is hash-partitioned into shards of about `shard_examples` rows. In each epoch, every shard trains on
    `steps` mini-batches of `batch_examples`, and the weights are then averaged across shards.
    """

    max_examples: int = 20_000
    shard_examples: int = 2_500
    rank: int = 8
    epochs: int = 3
    steps: int = 80
    batch_examples: int = 32
    rate: float = 0.1
    decay: float = 1e-3
    seed: int = 7


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size model weights and the column expressions that supply a document's metadata features."""

    weights: np.ndarray
    metadata: tuple[Column, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        training: TrainingConfig | None = None,
    ) -> "QualityModel":
        """Train on `labels`, which has a `doc_id` column and a `label` column of 0 or 1.

        Null labels, null ids and labels with no matching document are ignored. Multiple labels for an id are averaged,
        and examples are deduplicated by id. If there are no labels, the model scores every text 0.5.
        """
        training = training or TrainingConfig()
        examples_df = materialize(
            _sample_examples(docs, labels, metadata, training), "quality-examples"
        )
        weights = factorisation.init_weights(NUM_FEATURES, training.rank, training.seed)
        num_shards = math.ceil(examples_df.count() / training.shard_examples)
        if not num_shards:
            return cls(np.zeros_like(weights), tuple(metadata))
        for epoch in range(training.epochs):
            shuffle_key = xxhash64("doc_id", "indices", lit(epoch))
            sharded_df = examples_df.withColumns(
                {"order": shuffle_key, "shard": pmod(shuffle_key, lit(num_shards))}
            )
            weights = (
                weights
                + sum_weight_deltas(
                    sharded_df, weights, partial(_train_shard, training)
                )
                / num_shards
            )
        return cls(weights, tuple(metadata))

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add `output_col`, the predicted probability of label 1 for the full text, without a shuffle.

        A null text is scored as empty, and null metadata is a separate category. Rows are scored independently, so
        null ids and duplicate rows get no special handling, and empty input returns no rows.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
            examples = map(featurise, texts.to_pylist(), metadata.to_pylist())
            return [
                sigmoid(
                    np.array(
                        [
                            factorisation.predict_log_odds(
                                broadcast_weights.value, example
                            )
                            for example in examples
                        ]
                    )
                )
            ]

        return with_computed_columns(
            docs, _input_columns(self.metadata), score_batch, f"`{output_col}` double"
        )


def _input_columns(metadata: Sequence[Column]) -> list[Column]:
    return [
        utf8(),
        F.array(*(column.cast("string") for column in metadata)).cast("array<string>"),
    ]


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column],
    training: TrainingConfig,
) -> DataFrame:
    """Sample and featurise labelled documents. Ids are sampled first and then broadcast to avoid shuffling text."""
    mean_labels_df = (
        labels.filter(isnotnull("label"))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels_df = mean_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id")).limit(
        training.max_examples
    )
    inputs_df = docs.select("doc_id", *_input_columns(metadata)).toDF(
        "doc_id", "text", "metadata"
    )
    sample_df = inputs_df.join(broadcast(sampled_labels_df), "doc_id")

    def featurise_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
        examples = list(map(featurise, texts.to_pylist(), metadata.to_pylist()))
        return [
            [array.tobytes() for array in arrays]
            for arrays in zip(*examples, strict=True)
        ]

    features_df = with_computed_columns(
        sample_df,
        [col("text"), col("metadata")],
        featurise_batch,
        "indices binary, values binary",
    )
    deduplicated_df = features_df.groupBy("doc_id", "label").agg(
        F.min(struct("indices", "values")).alias("features")
    )
    return deduplicated_df.select("doc_id", "label", "features.*")


def _train_shard(
    training: TrainingConfig, weights: np.ndarray, shard: pa.Table
) -> None:
    examples = [
        (np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32))
        for indices, values in zip(
            shard["indices"].to_pylist(), shard["values"].to_pylist(), strict=True
        )
    ]
    labels = shard["label"].to_numpy()
    optimiser = Adagrad(weights, training.rate, caution=1.0)
    for batch_indices in np.arange(training.steps * training.batch_examples).reshape(
        training.steps, -1
    ) % len(examples):
        batch = [examples[index] for index in batch_indices]
        optimiser.step(
            *factorisation.compute_gradient(
                weights, batch, labels[batch_indices], training.decay
            )
        )
