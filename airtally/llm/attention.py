"""A small causal self-attention language model over subword ids, in NumPy.

A single attention layer with a residual connection processes a window of ids and outputs mixture weights for a few
latent states, each with its own distribution over the vocabulary. The mixture is exactly normalized but needs only one
row lookup per token, whereas a softmax over the vocabulary would read the whole table. The attention weights are
trained by gradient descent, and the states' emission distributions are estimated from expected token counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airtally.llm.learning import Adagrad, sum_by_row

_BATCH_TOKENS = 4096
_SMOOTHING = 0.002
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. `width` is the hidden size and number of states. Scoring windows start `stride` tokens apart."""

    width: int = 16
    window: int = 32
    stride: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and no longer than the window"
            )


class Windows(NamedTuple):
    """Rows of `window + 1` ids for next-token prediction. `counted` is the loss mask over the targets."""

    ids: np.ndarray
    counted: np.ndarray
    text: np.ndarray

    @classmethod
    def over(
        cls, texts: Sequence[np.ndarray], boundary_id: int, window: int, stride: int
    ) -> "Windows":
        """Build sliding windows that score each text's tokens and closing boundary token exactly once."""
        separator = np.full(1, boundary_id, texts[0].dtype)
        stream = np.concatenate(
            [part for text in texts for part in (separator, text)]
            + [separator.repeat(window + 1)]
        )
        lengths = np.array([len(text) + 1 for text in texts])
        window_counts = 1 + np.maximum(-((window - lengths) // stride), 0)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        ) * stride
        first_scored = np.where(offsets > 0, window - stride, 0)
        positions = np.arange(window)
        loss_mask = (positions >= first_scored[:, None]) & (
            positions < (lengths[text_indices] - offsets)[:, None]
        )
        starts = (np.cumsum(lengths) - lengths)[text_indices] + offsets
        return cls(
            sliding_window_view(stream, window + 1)[starts], loss_mask, text_indices
        )

    def batches(self, order: np.ndarray) -> Iterator["Windows"]:
        batch_size = max(_BATCH_TOKENS // self.counted.shape[1], 1)
        for start in range(0, len(order), batch_size):
            yield Windows(
                *(
                    field.take(order[start : start + batch_size], axis=0)
                    for field in self
                )
            )


class _ForwardPass(NamedTuple):
    """Forward pass activations for each window.

    Dividing long rows is slow, so normalization is deferred: multiply `attention` by `scale` and divide `states` by their sum.
    """

    inputs: np.ndarray
    transposed: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    states: np.ndarray


class AttentionModel:
    """A model stored as views of one matrix: token embeddings, emission counts, position embeddings and four projections.

    The last id is the boundary token that starts and ends every text.
    """

    def __init__(self, weights: np.ndarray, architecture: Architecture) -> None:
        self.weights, self.shape = weights, architecture
        num_ids = (len(weights) - architecture.window - 4 * architecture.width) // 2
        self.boundary = num_ids - 1
        self.embeddings, self.counts, self.layer = np.split(
            weights, [num_ids, 2 * num_ids]
        )
        self._positions = self.layer[: architecture.window]
        self._query, self._key, self._value, self._output = np.split(
            self.layer[architecture.window :], 4
        )
        self._totals = self.counts.sum(axis=0, dtype=np.float64)
        self._causal = np.tri(architecture.window, dtype=weights.dtype)

    @classmethod
    def untrained(
        cls, vocab_size: int, architecture: Architecture, seed: int
    ) -> "AttentionModel":
        """Initialize a model that predicts a uniform distribution over ids."""
        num_rows = 2 * (vocab_size + 1) + architecture.window + 4 * architecture.width
        weights = (
            np.random.default_rng(seed)
            .normal(0, architecture.width**-0.5, (num_rows, architecture.width))
            .astype(np.float32)
        )
        weights[vocab_size + 1 : 2 * (vocab_size + 1)] = 0
        return cls(weights, architecture)

    def log10_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each text, including its closing boundary token.

        After the first window, each token has at least `window - stride` tokens of context.
        """
        windows = Windows.over(
            texts, self.boundary, self.shape.window, self.shape.stride
        )
        text_log_probs = np.zeros(len(texts))
        is_first_window = np.diff(windows.text, prepend=-1) > 0
        for window_mask, overlap in (
            (is_first_window, 0),
            (~is_first_window, self.shape.window - self.shape.stride),
        ):
            for batch in windows.batches(np.flatnonzero(window_mask)):
                states = self._forward(batch.ids, overlap).states
                probs = _row_sums(
                    self._joint(states, batch.ids[:, overlap + 1 :])
                ) / _row_sums(states)
                log_probs = np.log10(probs[..., 0]) * batch.counted[:, overlap:]
                np.add.at(
                    text_log_probs, batch.text, log_probs.sum(axis=1, dtype=np.float64)
                )
        return text_log_probs

    def train(
        self,
        texts: Sequence[np.ndarray],
        rate: float,
        epochs: int = 1,
        forget_every: int | None = None,
    ) -> None:
        """Train on every token of `texts`, halving the emission counts every `forget_every` steps."""
        windows = Windows.over(
            texts, self.boundary, self.shape.window, self.shape.window
        )
        rng = np.random.default_rng(0)
        order = np.concatenate(
            [rng.permutation(len(windows.ids)) for _ in range(epochs)]
        )
        embedding_optimizer = Adagrad(self.embeddings, rate, caution=10.0)
        layer_optimizer = Adagrad(self.layer, rate / 3, caution=1e4)
        for step, batch in enumerate(windows.batches(order), 1):
            posteriors, grad_inputs, grad_layer = self.gradients(batch)
            embedding_optimizer.step(
                *sum_by_row(batch.ids[:, :-1].ravel(), grad_inputs)
            )
            layer_optimizer.step(np.arange(len(grad_layer)), grad_layer)
            targets, counts = sum_by_row(batch.ids[:, 1:].ravel(), posteriors)
            self.counts[targets] = self.counts.take(targets, axis=0) + counts
            self._totals += _column_sums(counts)
            if forget_every and step % forget_every == 0:
                self.counts *= 0.5
                self._totals *= 0.5

    def gradients(self, batch: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each target's state posteriors and the loss gradients with respect to the inputs and layer weights."""
        activations = self._forward(batch.ids)
        loss_mask = batch.counted[..., None].astype(self.weights.dtype)
        posteriors = self._joint(activations.states, batch.ids[:, 1:])
        posteriors *= loss_mask / _row_sums(posteriors)
        grad_logits = activations.states
        grad_logits *= loss_mask / _row_sums(grad_logits)
        grad_logits -= posteriors
        query_key, value_output = self._products()
        grad_context = _flat_matmul(grad_logits, value_output.T)
        grad_context *= activations.scale
        grad_scores = grad_context @ activations.transposed
        grad_scores -= _row_sums(grad_context * activations.context)
        grad_scores *= activations.attention
        grad_queries = grad_scores @ activations.inputs
        grad_inputs = grad_scores.mT @ activations.queries
        grad_inputs += activations.attention.mT @ grad_context
        grad_inputs += _flat_matmul(grad_queries, query_key.T)
        grad_inputs += _flat_matmul(grad_logits, self._output.T)
        grad_query_key = _sum_outer_products(activations.inputs, grad_queries)
        grad_value_output = _sum_outer_products(activations.context, grad_logits)
        grad_layer = [
            _column_sums(grad_inputs),
            grad_query_key @ self._key,
            grad_query_key.T @ self._query,
            grad_value_output @ self._output.T,
            self._value.T @ grad_value_output
            + _sum_outer_products(activations.inputs, grad_logits),
        ]
        return _flatten(posteriors), _flatten(grad_inputs), np.concatenate(grad_layer)

    def _products(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fused query-key and value-output matrices, which let unprojected inputs act as keys and values."""
        return self._query @ self._key.T, self._value @ self._output

    def _forward(self, ids: np.ndarray, overlap: int = 0) -> _ForwardPass:
        """Run the forward pass. The first `overlap` positions are context only, since an earlier window scores them."""
        query_key, value_output = self._products()
        inputs = self.embeddings.take(ids[:, :-1], axis=0)
        inputs += self._positions
        query_inputs = np.ascontiguousarray(inputs[:, overlap:])
        transposed = inputs.mT.copy()
        queries = _flat_matmul(query_inputs, query_key)
        attention = _clipped_exp(queries @ transposed)
        attention *= self._causal[overlap:]
        scale = (1 / _row_sums(attention)).repeat(self.shape.width, axis=-1)
        context = attention @ inputs
        context *= scale
        logits = _flat_matmul(context, value_output)
        logits += _flat_matmul(query_inputs, self._output)
        return _ForwardPass(
            inputs, transposed, queries, attention, scale, context, _clipped_exp(logits)
        )

    def _joint(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Multiply each state's mixture weight by its emission probability for the target."""
        joint = self.counts.take(targets, axis=0)
        joint += _SMOOTHING
        inverse_totals = (1 / (self._totals + _SMOOTHING * len(self.counts))).astype(
            joint.dtype
        )
        joint *= inverse_totals[None].repeat(targets.shape[1], axis=0)
        joint *= states
        return joint


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate in place. Clipping prevents overflow and is much cheaper than finding each short row's maximum."""
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _flatten(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _flat_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply by a square matrix in a single matmul, whereas a batched `@` would run one per window."""
    return (_flatten(vectors) @ matrix).reshape(vectors.shape)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _flatten(left).T @ _flatten(right)


def _row_sums(vectors: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul, which is several times faster than `sum` on short rows."""
    return (_flatten(vectors) @ np.ones(vectors.shape[-1], vectors.dtype)).reshape(
        *vectors.shape[:-1], 1
    )


def _column_sums(rows: np.ndarray) -> np.ndarray:
    return (np.ones(len(rows), rows.dtype) @ rows.reshape(len(rows), -1)).reshape(
        rows.shape[1:]
    )
