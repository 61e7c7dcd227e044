"""Tests that word-by-word tokenization matches tokenizing the full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from airtally.llm.subwords import SubwordTokenizer
from airtally.llm.tables import resolve_vocabulary_path
from airtally.llm.token_ids import pack_token_ids
from airtally.llm.words import Words

FRAGMENTS = [
    *" \n\x0b\x01\x1c\x85\xa0 \u0301aeJÉßΣİ1.,?'🙂",
    "'s",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=2,
        max_size=6,
    )
)
def test_encoding_sliced_array_matches_full_text_tokenization(
    subwords, tokenizer, texts
):
    words = Words.of(pa.array([text.encode() for text in texts]).slice(1))
    expected = [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts[1:]
    ]
    assert subwords.encode(words).to_pylist() == expected


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens(["ord"]),
    ],
    ids=["as given", "cased", "marks stay on their words", "an added word"],
)
def test_case_and_punctuation_variants_match_reference_tokenizer(
    tokenizer, tmp_path, change
):
    modified_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    change(modified_tokenizer)
    modified_tokenizer.save(str(tmp_path / "tokenizer.json"))
    subwords = SubwordTokenizer(tmp_path / "tokenizer.json")
    for texts in (
        ["", " "],
        ["word Word WORD, word. word?! Été; été ÿß: . 1. o'ér."],
        ["Word! other"],
    ):
        expected = [
            pack_token_ids(
                modified_tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]
        assert (
            subwords.encode(Words.of(pa.array(texts, pa.binary()))).to_pylist()
            == expected
        )


def test_invalid_utf8_is_tokenized_as_replacement_characters(subwords, tokenizer):
    # Synthetic text containing invalid UTF-8 sequences.
    text = b"caf\xc3 caf\xc3. \xff \xe9t\xe9,"
    expected = pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )
    assert subwords.encode(Words.of(pa.array([text]))).to_pylist() == [expected]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        SubwordTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
