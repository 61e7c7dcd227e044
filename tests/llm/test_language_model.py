"""Tests for the attention model's scoring, gradients and training, and for the unigram baseline."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from airtally.llm import jobs
from airtally.llm.attention import Architecture, AttentionModel, Windows
from airtally.llm.language_model import TrainingConfig, assign_shards, score_texts
from airtally.llm.learning import repartition_by_shard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)

ARCHITECTURE = Architecture(width=4, window=6, stride=4)
BASELINE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


@pytest.fixture
def model() -> AttentionModel:
    """Build a float64 model with five token IDs, a boundary token and non-uniform counts."""
    weights = AttentionModel.untrained(5, ARCHITECTURE, seed=1).weights.astype(
        np.float64
    )
    weights[6:12] = np.random.default_rng(2).uniform(0, 9, (6, 4))
    return AttentionModel(weights, ARCHITECTURE)


def compute_next_token_probs(model: AttentionModel, context: list[int]) -> np.ndarray:
    """Compute the next-token distribution for `context` with an unbatched reference implementation."""
    query, key, value, output = np.split(model.layer[ARCHITECTURE.window :], 4)
    inputs = model.embeddings[context] + model.layer[: len(context)]
    attention = np.exp(inputs @ key @ (inputs[-1] @ query))
    states = np.exp(
        (inputs[-1] + attention / attention.sum() @ inputs @ value) @ output
    )
    emissions = model.counts + 0.002
    return emissions / emissions.sum(axis=0) @ (states / states.sum())


def assert_baseline(result, rows: list[tuple[int | None, bool, str | None]]) -> None:
    tokens_per_doc = [
        [*(text or "").encode().lower().split(), None] for _, _, text in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokens_per_doc, strict=True)
        if not row[1]
        for token in tokens
    )
    total = counts.total()
    expected = [
        (*row[:2], len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for row, tokens in zip(rows, tokens_per_doc, strict=True)
    ]
    baseline = to_sorted_tuples(
        [row[name] for name in BASELINE_COLUMNS] for row in result
    )
    for actual_row, expected_row in zip(
        baseline, to_sorted_tuples(expected), strict=True
    ):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-10),
        )


@pytest.mark.parametrize("length", [0, 1, 4, 5, 6, 9, 10, 23])
def test_sliding_windows_score_each_token_once_from_left_context(model, length):
    tokens = np.random.default_rng(length).integers(5, size=length)
    ids, expected = [5, *tokens.tolist(), 5], 0.0
    for pos in range(length + 1):
        start = (
            max(pos - ARCHITECTURE.window + ARCHITECTURE.stride, 0)
            // ARCHITECTURE.stride
            * ARCHITECTURE.stride
        )
        probs = compute_next_token_probs(model, ids[start : pos + 1])
        assert probs.sum() == pytest.approx(1)
        expected += math.log10(probs[ids[pos + 1]])
    other_tokens = np.array([1, 2, 3])
    assert model.log10_probabilities([other_tokens, tokens, other_tokens])[
        1
    ] == pytest.approx(expected)


def test_gradients_match_finite_differences(model):
    tokens = np.array([3, 0, 3, 4])
    batch = Windows.over(
        [tokens], model.boundary, ARCHITECTURE.window, ARCHITECTURE.window
    )
    _, input_grad, layer_grad = model.gradients(batch)
    delta = AttentionModel(
        1e-6 * np.random.default_rng(3).standard_normal(model.weights.shape),
        ARCHITECTURE,
    )
    delta.counts[:] = 0
    model_plus, model_minus = (
        AttentionModel(model.weights + sign * delta.weights, ARCHITECTURE)
        for sign in (1, -1)
    )
    numerical = (
        (
            model_minus.log10_probabilities([tokens])
            - model_plus.log10_probabilities([tokens])
        )[0]
        * math.log(10)
        / 2
    )
    analytic = (input_grad * delta.embeddings[batch.ids[0, :-1]]).sum() + (
        layer_grad * delta.layer
    ).sum()
    assert analytic == pytest.approx(numerical)


def test_job_computes_exact_baseline_and_beats_subword_unigram_on_held_out_texts(
    spark, corpus_dir, corpus_texts, tokenizer
):
    result = jobs.language_model_scores(spark, corpus_dir).collect()
    rows = [
        (doc_id, crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in corpus_texts.items()
    ]
    assert_baseline(result, rows)
    train_counts = Counter()
    held_out_counts = Counter()
    for _, held_out, text in rows:
        (held_out_counts if held_out else train_counts).update(
            [*tokenizer.encode(text).ids, None]
        )
    total = train_counts.total() + 0.03 * tokenizer.get_vocab_size()
    unigram_score = sum(
        count * math.log10((train_counts[token] + 0.03) / total)
        for token, count in held_out_counts.items()
    )
    assert sum(row.score for row in result if row.held_out) > 0.85 * unigram_score


def test_model_learns_word_order_without_held_out_leakage(spark, subwords):
    phrase = "the quick brown fox jumps over a lazy dog " * 8
    reversed_phrase = " ".join(reversed(phrase.split()))
    rows = [(n, phrase) for n in range(900)] + [(-1, phrase), (-2, reversed_phrase)]
    config = TrainingConfig(shard_tokens=30_000)

    def compute_scores(docs):
        return {
            row.doc_id: row.score
            for row in score_texts(docs, col("doc_id") < 0, subwords, config).collect()
        }

    scores = compute_scores(documents(spark, rows))
    scores_with_extra_held_out = compute_scores(
        documents(
            spark, rows + [(-3 - n, reversed_phrase) for n in range(900)]
        ).repartition(5)
    )
    assert scores[-1] > scores[-2] + 30
    assert scores_with_extra_held_out[-2] == pytest.approx(scores[-2], rel=1e-4)


@pytest.mark.parametrize("max_frequent_words", [0, 20])
def test_scores_edge_case_rows_with_small_broadcast_vocabulary(
    spark, subwords, max_frequent_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (None, generate_text(2)),
        (22, generate_text(3)),
    ]
    config = TrainingConfig(max_frequent_words=max_frequent_words, max_warm_up_epochs=1)
    result = score_texts(
        add_conflicting_columns(documents(spark, rows)),
        col("doc_id") % 3 == 1,
        subwords,
        config,
    ).collect()
    assert_baseline(
        result,
        [
            (doc_id, doc_id is not None and doc_id % 3 == 1, text)
            for doc_id, text in rows
        ],
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_empty_training_set_gives_uniform_subword_distribution(spark, subwords):
    (row,) = score_texts(
        documents(spark, [(1, "the dog")]), lit(True), subwords
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(subwords.size + 1))
    assert score_texts(documents(spark, []), lit(False), subwords).collect() == []


@pytest.mark.parametrize("repeated_id", [0, None])
def test_shards_stay_balanced_with_skewed_doc_ids(spark, repeated_id):
    doc_id = when(col("id") % 3 == 0, lit(repeated_id)).otherwise(col("id"))
    texts = spark.range(180_000).select(
        col("id").alias("row"), doc_id.alias("doc_id"), lit(b"ab").alias("ids")
    )
    shard_sizes = dict(assign_shards(texts, 30).groupBy("shard").count().collect())
    assert sum(shard_sizes.values()) == 180_000 and max(shard_sizes.values()) < 6_600


def test_each_shard_is_grouped_in_its_own_partition(spark):
    examples = repartition_by_shard(
        spark.range(1_400).select((col("id") % 14).alias("shard")), 14
    )
    groups = examples.groupBy("shard").count().withColumn("task", spark_partition_id())
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        (shard, 100, shard) for shard in range(14)
    )
