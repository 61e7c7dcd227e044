"""Detect and redact personally identifiable information (PII) using weak supervision.

Deterministic rules identify the base spans. Labeling functions vote on lower-confidence candidates, and their
reliabilities are estimated from the votes across the corpus. The resulting soft labels train a logistic span
classifier, which makes the final decision on each candidate.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from airtally.llm.columns import utf8
from airtally.llm.label_model import estimate_reliabilities, compute_vote_weights
from airtally.llm.learning import Adagrad, sigmoid
from airtally.llm.pii_labelers import LABELERS, Gazetteer, Mention
from airtally.llm.pii_spans import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    merge_spans,
    redact_spans,
)
from airtally.llm.tasks import (
    Columns,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from airtally.sources.scratch import materialize

MAX_EXAMPLES = 50_000

_BUCKETS = 2**18
_FEATURES = 5
_STEPS = 100
_PENALTY = 5.0
# Log-odds bias applied when every labeler abstains, so the span needs stronger evidence from its features.
_NO_VOTE_LOG_ODDS = -2.0
_SHAPES = [(re.compile(r"[0-9]"), "9"), (re.compile(r"[^\W\d_]+"), "a")]


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier with per-labeler reliabilities. `weights` holds vote weights, then hashed feature weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    gazetteer: Gazetteer
    threshold: float = 0.6

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        gazetteer: Gazetteer | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> "SpanClassifier":
        """Train on unlabelled texts. If there are no candidates, the labelers keep their prior reliabilities.

        Spark counts spans by vote pattern, of which there are at most a few thousand. The classifier is then trained
        on the `max_examples` distinct spans with the smallest hashes, or on all of them if there are fewer.
        """
        gazetteer = gazetteer or Gazetteer()
        partial_counts_df = map_batches(
            docs.select(utf8()),
            lambda batches: _count_examples(batches, gazetteer),
            "votes array<byte>, base boolean, features array<int>, count long",
        )
        examples_df = materialize(
            partial_counts_df.groupBy("votes", "base", "features").agg(
                F.sum("count").alias("count")
            ),
            "spans",
        )
        vote_patterns = (
            examples_df.groupBy("votes", "base")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        reliabilities = estimate_reliabilities(
            _to_matrix(vote_patterns, "votes", len(LABELERS)),
            vote_patterns["count"].to_numpy(),
            vote_patterns["base"].to_numpy(),
            np.array(list(LABELERS.values())),
        )
        sample = (
            examples_df.orderBy(xxhash64("votes", "base", "features"))
            .limit(max_examples)
            .toArrow()
        )
        reliability_by_labeler = {
            labeler.__name__: float(value)
            for labeler, value in zip(LABELERS, reliabilities, strict=True)
        }
        return cls(
            reliability_by_labeler,
            _train(sample, compute_vote_weights(reliabilities)),
            gazetteer,
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` column with each PII span's `kind`, `start` and `end` in code points, and `base` flag.

        Spans are sorted by kind and start. Base spans are always kept, and predicted spans never overlap them. The
        full text is searched, and a null or empty text has no spans. Rows are processed independently, so null ids
        and duplicate rows get no special handling, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def detect_spans(text: str) -> list[tuple]:
            base_spans, predicted_spans = broadcast_model.value.spans_in(text)
            spans = [(*span, True) for span in base_spans] + [
                (*span, False) for span in predicted_spans
            ]
            return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))

        schema = "spans array<struct<kind string, start int, end int, base boolean>>"
        return with_computed_columns(
            docs,
            [utf8()],
            lambda texts: [list(map(detect_spans, _decode_texts(texts)))],
            schema,
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span detected by `find` with a placeholder for its kind, e.g. `[EMAIL]`. Nulls are preserved."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def redact_text(text: bytes | None) -> str | None:
            if text is None:
                return None
            base_spans, predicted_spans = broadcast_model.value.spans_in(
                decoded := text.decode(errors="replace")
            )
            return redact_spans(decoded, base_spans + predicted_spans)

        input_cols = [col("text").cast("binary")]
        return with_computed_columns(
            docs,
            input_cols,
            lambda texts: [list(map(redact_text, texts.to_pylist()))],
            "text string",
        )

    def spans_in(self, text: str) -> tuple[list[Span], list[Span]]:
        """Return the base spans in `text` and the merged candidate spans that the classifier accepts."""
        base_spans = find_base_spans(text)
        predicted_spans = [
            span
            for span in find_candidate_spans(text, base_spans)
            if self.chance(Mention.of(text, span)) >= self.threshold
        ]
        return base_spans, merge_spans(predicted_spans)

    def chance(self, mention: Mention) -> float:
        """Return the predicted probability that a candidate is PII."""
        votes = _apply_labelers(mention, self.gazetteer)
        vote_log_odds = (
            self.weights[: len(votes)] @ votes if any(votes) else _NO_VOTE_LOG_ODDS
        )
        return sigmoid(
            vote_log_odds + self.weights[list(_extract_features(mention))].sum()
        )


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts.to_pylist())


def _apply_labelers(mention: Mention, gazetteer: Gazetteer) -> tuple[int, ...]:
    return tuple(labeler(mention, gazetteer) for labeler in LABELERS)


def _extract_features(mention: Mention) -> tuple[int, ...]:
    """Return the weight indices for a span's shape, its first and last words, and the words on either side."""
    shape = mention.value
    for pattern, replacement in _SHAPES:
        shape = pattern.sub(replacement, shape)
    features = (
        shape,
        mention.words[:1],
        mention.words[-1:],
        mention.leading[-1:],
        mention.after.lower().split()[:1],
    )
    hashes = (
        crc32(f"{mention.kind} {index} {feature or shape}".encode())
        for index, feature in enumerate(features)
    )
    return tuple(len(LABELERS) + value % _BUCKETS for value in hashes)


def _count_examples(
    batches: Iterator[pa.RecordBatch], gazetteer: Gazetteer
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        counts = Counter()
        for text in _decode_texts(batch.column(0)):
            base_spans = find_base_spans(text)
            for index, span in enumerate(
                base_spans + find_candidate_spans(text, base_spans)
            ):
                if any(
                    votes := _apply_labelers(
                        mention := Mention.of(text, span), gazetteer
                    )
                ):
                    counts[
                        votes, index < len(base_spans), _extract_features(mention)
                    ] += 1
        if counts:
            yield *zip(*counts, strict=True), list(counts.values())


def _to_matrix(table: pa.Table, column_name: str, width: int) -> np.ndarray:
    return table[column_name].combine_chunks().flatten().to_numpy().reshape(-1, width)


def _train(sample: pa.Table, prior_vote_weights: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularisation towards the label model's weights.

    Each example is also used with its votes masked, so that the features learn to predict without them.
    """
    votes = _to_matrix(sample, "votes", len(LABELERS)).astype(np.float64)
    features = _to_matrix(sample, "features", _FEATURES)
    labels = np.where(sample["base"].to_numpy(), 1, sigmoid(votes @ prior_vote_weights))
    active_features, feature_indices = np.unique(features, return_inverse=True)
    initial_params = np.append(prior_vote_weights, np.zeros(len(active_features)))
    params = initial_params.copy()
    optimiser, (vote_weights, feature_weights) = Adagrad(
        params, rate=0.5, caution=1.0
    ), np.split(params, [len(prior_vote_weights)])
    for _ in range(_STEPS):
        feature_log_odds = feature_weights[feature_indices].sum(axis=1)
        error = sigmoid(votes @ vote_weights + feature_log_odds) - labels
        masked_error = sigmoid(feature_log_odds) - labels
        feature_gradient = np.bincount(
            feature_indices.ravel(),
            (error + masked_error).repeat(_FEATURES),
            len(active_features),
        )
        optimiser.step(
            np.arange(len(params)),
            np.append(error @ votes, feature_gradient)
            + _PENALTY * (params - initial_params),
        )
    weights = np.append(vote_weights, np.zeros(_BUCKETS))
    weights[active_features] = feature_weights
    return weights.astype(np.float32)
