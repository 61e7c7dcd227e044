"""Tests for factorisation machine scores and gradients, and the quality classifier's held-out accuracy."""

from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from airtally.llm import factorisation, jobs
from airtally.llm.quality import QualityModel, TrainingConfig
from airtally.llm.tables import read_documents, read_labels
from airtally.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

WEIGHTS = np.random.default_rng(0).standard_normal((9, 4))
EXAMPLE = np.array([0, 3, 4, 7]), np.array([0.5, 1.0, -2.0, 0.25])


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def test_linear_time_score_matches_pairwise_sum():
    features = list(zip(*EXAMPLE, strict=True))
    linear = WEIGHTS[-1, 0] + sum(
        WEIGHTS[index, 0] * value for index, value in features
    )
    pairwise = sum(
        WEIGHTS[i, 1:] @ WEIGHTS[j, 1:] * x * y
        for (i, x), (j, y) in combinations(features, 2)
    )
    assert factorisation.predict_log_odds(WEIGHTS, EXAMPLE) == pytest.approx(
        linear + pairwise
    )


def test_gradient_matches_finite_differences():
    def compute_loss(weights):
        return np.logaddexp(0, -factorisation.predict_log_odds(weights, EXAMPLE))

    indices, gradient = factorisation.compute_gradient(
        WEIGHTS, [EXAMPLE], [1.0], decay=0
    )
    delta = 1e-6 * np.random.default_rng(1).standard_normal(WEIGHTS.shape)
    assert (gradient * delta[indices]).sum() == pytest.approx(
        (compute_loss(WEIGHTS + delta) - compute_loss(WEIGHTS - delta)) / 2
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = read_labels(spark, corpus_dir)
    scored = (
        jobs.quality_scores(spark, corpus_dir)
        .join(labels, "doc_id", "left")
        .orderBy("doc_id")
        .toPandas()
    )
    assert scored["held_out"].tolist() == [
        crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"] & scored["quality"].notna()]
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.9

    is_held_out = col("doc_id").isin(held_out["doc_id"].tolist())
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = read_documents(spark, corpus_dir).withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = jobs.quality_scores(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert rescored["score"].tolist() == pytest.approx(
        scored["score"].tolist(), abs=1e-6
    )


def test_model_learns_xor_from_feature_interactions(spark):
    rows = [(n, ("left", "right")[n % 2], n // 2 % 2) for n in range(200)]
    docs = create_small_df(spark, rows, "doc_id long, text string, shelf int")
    xor_labels = make_labels_df(spark, [(n, (n + shelf) % 2) for n, _, shelf in rows])
    model = QualityModel.fit(
        docs,
        xor_labels,
        [col("shelf")],
        TrainingConfig(shard_examples=100, rate=0.3, steps=150),
    )
    assert all(
        round(row.score) == (row.doc_id + row.shelf) % 2
        for row in model.score(docs).collect()
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (None, generate_text(1)),
    ]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    edge_case_labels = make_labels_df(
        spark,
        [
            (0, 0),
            (8, 0),
            (9, None),
            (20, 1),
            (20, 1),
            (4, 0),
            (4, 1),
            (None, 1),
            (99, 1),
        ],
    )
    scored = (
        QualityModel.fit(
            docs, edge_case_labels, [col("n_chars")], TrainingConfig(steps=5)
        )
        .score(docs)
        .collect()
    )
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] < 0.5 < scores[20] == scores[None]


def test_empty_training_set_gives_neutral_score(spark):
    model = QualityModel.fit(documents(spark, []), make_labels_df(spark, [(1, 1)]))
    assert [
        row.score for row in model.score(documents(spark, [(1, "text")])).collect()
    ] == [0.5]
    assert model.score(documents(spark, [])).collect() == []


def test_duplicate_labelled_rows_do_not_affect_training(spark):
    rows = [(1, "a calm and clear sentence"), (2, "$$$ !!! $$$")]
    labels = make_labels_df(spark, [(1, 1), (2, 0)])
    baseline_model, model_with_duplicates = (
        QualityModel.fit(
            create_small_df(spark, docs, "doc_id long, text string"),
            labels,
            training=TrainingConfig(epochs=1),
        )
        for docs in (rows, rows + rows[:1] * 500)
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)
