"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import byte_bpe, jobs
from airtally.llm.perfect_hash import PerfectHash
from airtally.llm.tables import resolve_vocabulary_path
from airtally.llm.token_ids import pack_token_ids
from airtally.sources.frames import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    add_conflicting_columns,
)

EDGE_CASE_CHARACTERS = (
    "aaabetsST' 01²٣\n\t\r\x0b\x1c\x1f\x85\xa0\u180e\u2028\u3000\u200b.!_é\u0301漢🙂"
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = resolve_vocabulary_path(jobs.BYTE_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def vocabulary(ranks) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("size", [1, 2, 3, 100, None])
def test_hash_is_minimal_and_perfect(ranks, size):
    keys = list(ranks)[:size]
    perfect_hash = PerfectHash(keys)
    assert sorted(map(perfect_hash.slot, keys)) == list(range(len(keys)))
    assert 0 <= perfect_hash.slot(b"no such key") < len(keys)


def test_equal_ranks_merge_left_to_right():
    assert byte_bpe.merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]
    assert byte_bpe.merge_bytes(
        b"abc", {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4}
    ) == [0, 3]


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.text(EDGE_CASE_CHARACTERS, max_size=60))
def test_encoding_matches_tiktoken(vocabulary, library, text):
    assert vocabulary.encode(pa.array([text.encode()])) == [
        pack_token_ids(library(text))
    ]


def test_pretokenization_matches_tiktoken_for_every_code_point(vocabulary, library):
    """A contraction stays intact after a letter or digit, but after a symbol its apostrophe joins that symbol."""
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        "'s".join(characters[start : start + 50]) + "'s"
        for start in range(0, len(characters), 50)
    ]
    actual = vocabulary.encode(pa.array(texts, pa.binary()))
    assert [
        ascii(text)
        for text, ids in zip(texts, actual, strict=True)
        if ids != pack_token_ids(library(text))
    ] == []


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "no id")]
    encoded = byte_bpe.encode(
        add_conflicting_columns(documents(spark, rows)), vocabulary
    )
    result = byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "ids", "n_tokens", "decoded", "row"
    )
    expected = [
        (
            n,
            pack_token_ids(library(text)),
            len(library(text)),
            (text or "").encode(),
            "mine",
        )
        for n, text in rows
    ]
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    df = create_small_df(
        spark,
        [
            (None,),
            (b"\x01\x00",),
            (pack_token_ids([5, 2**32 - 1]),),
            (pack_token_ids([50_256]),),
        ],
        "ids binary",
    )
    assert [row.decoded for row in byte_bpe.decode(df, vocabulary).collect()] == [
        None
    ] * 4


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        byte_bpe.encode(documents(spark, []), vocabulary, verify=True).collect() == []
    )


def test_job_matches_tiktoken(spark, corpus_dir, corpus_texts, library):
    expected = [
        (
            doc_id,
            len(ids := library(text)),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus_texts.items()
    ]
    assert to_sorted_tuples(
        jobs.byte_pair_round_trip(spark, corpus_dir)
    ) == to_sorted_tuples(expected)
