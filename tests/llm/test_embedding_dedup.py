"""Tests for embedding deduplication and the similarity estimator used to filter candidate pairs."""

import math

import numpy as np
import pytest

from airtally.llm import embedding_dedup, jobs
from airtally.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from airtally.llm.tiles import map_tiles
from airtally.llm.vector_codes import Quantiser
from airtally.sources.frames import create_small_df
from tests.llm.corpora import (
    to_sorted_tuples,
    find_connected_components,
    add_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors with varied norms and intra-cluster cosines above and below 0.98. A third share one cluster."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, dimensions))[
        np.where(np.arange(count) % 3, rng.integers(60, size=count), 0)
    ]
    return (centres + 0.16 * rng.standard_normal((count, dimensions))) * rng.uniform(
        0.1, 9, (count, 1)
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("dimensions", "block_rows", "is_banded"),
    [(64, 2048, False), (200, 150, False), (24, 12, True)],
)
def test_link_counts_and_components_match_brute_force(
    spark, dimensions, block_rows, is_banded
):
    vectors = make_clustered_vectors(900, dimensions)
    labels = np.arange(900) % 7 // 6
    vectors[700:740] = vectors[:40]
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = find_connected_components(range(900), np.argwhere(adjacency).tolist())
    config = SearchConfig(block_rows=block_rows)
    assert adjacency.sum() > 500 and (config.bands(700)[1] > 0) == is_banded
    df = create_small_df(
        spark,
        list(zip(range(900), vectors.tolist(), labels.tolist(), strict=True)),
        SCHEMA,
    )
    expected = [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n) for n in range(900)
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(add_conflicting_columns(df), config)
    ) == to_sorted_tuples(expected)


def test_estimates_are_unbiased_and_within_error_margins():
    base, orthogonal = np.eye(2, 128)
    pair = np.stack([base, 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal])
    errors, margins = [], []
    for quantiser in (Quantiser(128, seed) for seed in range(150)):
        sketches = quantiser.sketch(pair)
        errors.append(
            quantiser.corrected_codes(sketches)[0] @ quantiser.rounded(sketches)[1]
            - 0.98
        )
        margins.append(quantiser.margins(sketches, 0.98, SearchConfig().deviations)[0])
    assert abs(np.mean(errors)) < 0.004
    assert (np.abs(errors) < margins).all() and max(margins) < 0.15


@pytest.mark.parametrize("dimensions", [2, 3, 17, 64, 385])
def test_error_bound_does_not_prune_pairs_at_threshold(dimensions):
    base, other = map(
        unit, np.random.default_rng(3).standard_normal((2, 20_000, dimensions))
    )
    other = unit(other - base * (base * other).sum(axis=1, keepdims=True))
    quantiser = Quantiser(dimensions, seed=7)
    sketches = quantiser.sketch(
        np.vstack([base, 0.98 * base + math.sqrt(1 - 0.98**2) * other])
    )
    estimates = (
        quantiser.corrected_codes(sketches)
        * np.roll(quantiser.rounded(sketches), 20_000, axis=0)
    ).sum(axis=1)
    assert (
        estimates + quantiser.margins(sketches, 0.98, SearchConfig().deviations) >= 0.98
    ).all()
    assert sketches.code[0].nbytes + sketches.levels[0].nbytes == math.ceil(
        dimensions / 8
    ) + math.ceil(dimensions / 2)


def test_full_vectors_are_shuffled_only_to_first_bucket_shared_with_a_neighbour(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).standard_normal((600, 128))
    shuffled_nodes = []
    vectors[:10] = vectors[10:20] + 0.1 * vectors[:10]

    def map_tiles_spy(input_df, *args):
        if "embedding" in input_df.columns:
            shuffled_nodes.extend(row.node for row in input_df.select("node").collect())
        return map_tiles(input_df, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", map_tiles_spy)
    df = create_small_df(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())], SCHEMA
    )
    config = SearchConfig(block_rows=12)
    assert config.bands(600)[0] > 10
    assert find_near_duplicate_vectors(df, config).filter("n_links = 1").count() == 20
    assert sorted(shuffled_nodes) == list(range(20))


def test_banding_limits_replication_for_large_label_groups():
    bands, bits = SearchConfig().bands(10**10)
    assert bands < 120 and 10**10 / 2**bits <= 2048


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(None, [1.0, 1.0], 1), (34, [-2.0], 1)]
    duplicates = [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (n, 3, 1, n == 1) for n in (1, 2, 3, 3)
    ]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(create_small_df(spark, rows + duplicates, SCHEMA))
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_small_df(spark, [], SCHEMA)).collect() == []
    )


def test_job_returns_one_row_per_vector(spark, corpus_dir):
    groups = jobs.near_vectors(spark, corpus_dir)
    assert dict(groups.dtypes) == {
        "vec_id": "bigint",
        "n_links": "bigint",
        "component_id": "bigint",
        "kept": "boolean",
    }
    assert (
        groups.count() == spark.read.parquet(f"{corpus_dir}/embeddings.parquet").count()
    )
