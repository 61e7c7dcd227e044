"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, inline

from airtally.llm import jobs
from airtally.llm.simhash import Ring, drop_near_duplicates, find_near_duplicate_groups
from airtally.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    find_connected_components,
    add_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1 if words else 0))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_brute_force(
    texts: dict[int, str | None], max_distance: int = 3
) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in find_connected_components(list(fingerprints), edges).items()
    ]


def make_near_duplicates(count: int) -> list[str]:
    words = generate_text(1, 150).split()
    return [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(count)
    ]


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (doc_id, f"{bits:016x}", root)
        for doc_id, bits, root in cluster_by_brute_force(corpus_texts)
    ]
    assert to_sorted_tuples(jobs.near_copies(spark, corpus_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize(("distance", "block_rows"), [(3, 8), (0, 512), (6, 512)])
def test_many_near_duplicates_and_edge_case_texts_match_brute_force(
    spark, distance, block_rows
):
    texts = dict(enumerate(EDGE_CASE_TEXTS + make_near_duplicates(300), start=-5))
    docs = add_conflicting_columns(documents(spark, list(texts.items())))
    groups = find_near_duplicate_groups(
        docs, max_distance=distance, block_rows=block_rows
    ).collect()
    assert to_sorted_tuples(
        (doc_id, bits % 2**64, root) for doc_id, bits, root in groups
    ) == to_sorted_tuples(cluster_by_brute_force(texts, distance))


def test_hamming_distance_three_always_matches_in_a_shared_bucket(spark):
    ring = Ring(3)
    masks = (
        create_small_df(spark, [(-1,)], "bits long")
        .select(inline(ring.cells(col("bits"))))
        .collect()
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    matched = np.zeros(len(differences), bool)
    for mask, start in masks:
        candidates = np.flatnonzero(differences & np.uint64(mask % 2**64) == 0)
        matched[
            candidates[
                ring.linked(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert matched.all()


def test_hamming_distance_four_does_not_match():
    rng = random.Random(0)
    differences = np.array(
        [sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(4000)],
        np.uint64,
    )
    assert len(Ring(3).linked(differences, np.arange(4000) % 4)) == 0


def test_duplicate_rows_share_a_group_and_null_ids_add_no_edges(spark):
    docs = documents(
        spark,
        [
            (2, "a b c"),
            (2, "a b c"),
            (1, "A  B C"),
            (None, "a b c"),
            (None, generate_text(9)),
        ],
    )
    groups = find_near_duplicate_groups(docs).drop("fingerprint")
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        [(2, 1), (2, 1), (1, 1), (None, 1), (None, None)]
    )


def test_deduplication_keeps_full_row_with_lowest_id_per_group(spark):
    rows = [
        (3, generate_text(1)),
        (1, generate_text(1).replace(" ", "\n")),
        (2, generate_text(2)),
        (None, generate_text(2)),
    ]
    assert to_sorted_tuples(
        drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    ) == to_sorted_tuples(add_conflicting_columns(documents(spark, rows[1:])))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
