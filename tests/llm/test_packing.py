"""Tests for the cutting-stock planner and lossless sequence packing."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import cutting_stock, jobs, packing
from airtally.llm.token_ids import ID_TYPE, pack_token_ids
from airtally.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)


def get_validated_sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence after asserting that sequence IDs and chunks are contiguous."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    patterns, pattern_counts = cutting_stock.solve_relaxation(sizes, demand, 100, gap=0)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    assert (
        sum(
            cutting_stock.plan_bins(
                dict(zip(sizes.tolist(), demand, strict=True)), 100
            ).values()
        )
        == 453
    )


def test_planner_beats_first_fit_decreasing():
    assert (
        sum(
            cutting_stock.plan_bins({51: 600, 27: 600, 26: 600, 23: 1200}, 100).values()
        )
        == 900
    )


def test_knapsack_finds_optimal_pattern():
    sizes = np.array([11, 7, 5, 3])
    prices = np.array([0.6, 0.41, -0.1, 0.12])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20
    ]
    best_patterns = cutting_stock.find_best_patterns(sizes, prices, 20)
    assert (best_patterns @ sizes <= 20).all()
    assert (best_patterns @ prices).max() == pytest.approx(
        (np.array(feasible_patterns) @ prices).max()
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    demand=st.dictionaries(
        st.integers(1, 40), st.integers(1, 20) | st.integers(1, 10**11)
    )
)
def test_plan_satisfies_demand_exactly(demand):
    plan = cutting_stock.plan_bins(demand, 40)
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 40
        packed_counts.update(
            {size: n_bins * count for size, count in Counter(pattern).items()}
        )
    assert packed_counts == demand


def test_job_packs_every_token_once_with_low_padding(
    spark, corpus_dir, corpus_texts, tokenizer
):
    chunks = jobs.packed_sequences(spark, corpus_dir).collect()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in corpus_texts.items()
    }
    expected = [
        (
            doc_id,
            start,
            len(chunk_tokens := ids[start : start + 4096]),
            crc32(pack_token_ids(chunk_tokens)),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    assert to_sorted_tuples(chunk[:5] for chunk in chunks) == to_sorted_tuples(expected)
    lengths = get_validated_sequence_lengths(chunks)
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, subwords, tokenizer
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1)),
        (20, generate_text(1)),
        (None, generate_text(2)),
    ]
    chunks = packing.chunk_documents(
        add_conflicting_columns(documents(spark, rows)),
        subwords,
        end_id=2,
        sequence_tokens=100,
    )
    packed = packing.pack(
        add_conflicting_columns(chunks), sequence_tokens=100, length_classes=30
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed, 0, sequence_tokens=100).collect()
    }
    assert max(get_validated_sequence_lengths(packed := packed.collect())) <= 100
    actual = [
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed
    ]
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    expected = [
        (n, start, pack_token_ids(ids[start : start + 100]))
        for n, ids in encoded_docs
        for start in range(0, len(ids), 100)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (1, 0, 0, 4, pack_token_ids([5] * 4)),
        (3, 1, 2, 1, pack_token_ids([7])),
        (2, 1, 0, 2, pack_token_ids([6, 6])),
    ]
    packed = create_small_df(
        spark,
        rows,
        "doc_id long, sequence_id long, offset long, length long, ids binary",
    )
    sequences = sorted(
        packing.assemble_sequences(packed, pad_id=9, sequence_tokens=8).collect()
    )
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [5] * 4,
        [6, 6, 7, 9, 9, 9, 9, 9],
    ]
    assert sequences[1][:4] == (1, 3, [0, 2], [2, 3])


def test_handles_skewed_chunk_lengths(spark):
    chunks = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS start", "IF(id % 3 = 0, 2048, 1024) AS length"
    )
    assert (
        get_validated_sequence_lengths(packing.pack(chunks).collect()) == [4096] * 2000
    )


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="length from 1 to 4096"):
        packing.pack(
            create_small_df(
                spark, [(1, 0, 4097)], "doc_id long, start long, length long"
            )
        )


def test_empty_input_returns_no_rows(spark, subwords):
    assert (
        packing.pack(
            packing.chunk_documents(documents(spark, []), subwords, end_id=2)
        ).collect()
        == []
    )
