"""Data-parallel training of NumPy models: each shard trains independently, and Spark sums the weight deltas."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.llm.tasks import prepare_workers
from airtally.operators.skew import shuffle_parallelism

_MAX_WAVES = 16


def repartition_by_shard(examples: DataFrame, num_shards: int) -> DataFrame:
    """Assign shards to partitions round-robin. Hash partitioning would give some several and leave others empty."""
    num_partitions = min(
        num_shards, _MAX_WAVES * shuffle_parallelism(examples.sparkSession)
    )
    return examples.withColumn("shard", examples["shard"].cast("int")).repartitionById(
        num_partitions, "shard"
    )


def sum_weight_deltas(
    examples: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, pa.Table], None],
) -> np.ndarray:
    """Run `train_fn` in place on a copy of the `weights` matrix for each `shard` of `examples`, and sum the deltas.

    Each shard is sorted by `order`, so the result does not depend on partitioning or task retries. Only updated rows
    are shuffled, and the driver collects a single matrix regardless of the number of shards.
    """
    prepare_workers(examples.sparkSession)
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    delta_cols = [f"change{column}" for column in range(weights.shape[1])]

    def compute_deltas(shard: pa.Table) -> pa.Table:
        local_weights = broadcast_weights.value.copy()
        train_fn(local_weights, shard.sort_by("order"))
        delta = local_weights - broadcast_weights.value
        rows = np.flatnonzero(delta.any(axis=1))
        return pa.table([rows, *delta[rows].T], ["row", *delta_cols])

    schema = "row long, " + ", ".join(f"{name} float" for name in delta_cols)
    shard_deltas = examples.groupBy("shard").applyInArrow(compute_deltas, schema)
    rows, *sums = shard_deltas.groupBy("row").sum(*delta_cols).toArrow().columns
    total_delta = np.zeros_like(weights)
    total_delta[rows.to_numpy()] = np.stack(
        [column.to_numpy() for column in sums], axis=1
    )
    return total_delta


def sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group `values` by the weight row indices in `rows`, and return the distinct indices and the sum for each."""
    rows = rows.astype(np.intp)
    is_used = np.zeros(rows.max() + 1, bool)
    is_used[rows] = True
    distinct_rows = np.flatnonzero(is_used)
    row_to_group = np.empty(len(is_used), np.int32)
    row_to_group[distinct_rows] = np.arange(len(distinct_rows))
    # `add.at` is fast only on flat arrays and has a per-element cost, so two columns are added as one complex number.
    packed_dtype = (
        np.result_type(values.dtype, np.complex64)
        if values.shape[1] % 2 == 0
        else values.dtype
    )
    packed_values = np.ascontiguousarray(values).view(packed_dtype)
    sums = np.zeros((len(distinct_rows), packed_values.shape[1]), packed_dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(row_to_group.take(rows), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), packed_values.ravel())
    return distinct_rows, sums.view(values.dtype)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


class Adagrad:
    """Adagrad optimiser that updates `weights` in place, shrinking each weight's step as its gradients accumulate.

    `caution` is the initial value of the squared-gradient accumulator; it keeps rarely updated rows close to their
    initial values.
    """

    def __init__(self, weights: np.ndarray, rate: float, caution: float) -> None:
        self._weights = weights
        self._rate = rate
        self._squares = np.full_like(weights, caution)

    def step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        sum_of_squares = self._squares.take(rows, axis=0) + gradient * gradient
        self._squares[rows] = sum_of_squares
        self._weights[rows] = self._weights.take(
            rows, axis=0
        ) - self._rate * gradient / np.sqrt(sum_of_squares)
