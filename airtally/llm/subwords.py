"""Subword token ids from a pretrained `tokenizers` file, computed once per distinct word."""

import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from airtally.llm.token_ids import ID_TYPE, pack_token_ids
from airtally.llm.words import Words, find_word_indices

_WORDS_PER_BATCH = 256
_MAX_CACHE_BYTES = 12 * 2**20
# A sentinel word that rarely occurs in real text. Its token id marks the word boundaries in a batch.
_SEPARATOR = b"\x01"

# Latin-1 letters and common trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"


class SubwordTokenizer:
    """Wraps a tokenizer that discards whitespace, so a text's token ids are the concatenation of its words' ids."""

    def __init__(self, path: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._divider = self._ids(_SEPARATOR)
        self.size = self._tokenizer.get_vocab_size()
        sample = b" Two  words\n\tand more. "
        if self._ids(sample) != [
            token_id for word in sample.split() for token_id in self._ids(word)
        ]:
            raise ValueError(f"the tokenizer in {path} gives ids to white space")
        self._plain = (
            _FastPathEncoder(self._tokenizer)
            if _FastPathEncoder.suits(self._tokenizer)
            else None
        )

    def encode(self, words: Words) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if self._plain:
            stems, punct_ids = self._plain.parts(words.distinct)
            ids = pc.binary_join_element_wise(self._looked_up(stems), punct_ids, b"")
        else:
            ids = self._looked_up(words.distinct)
        return pc.binary_join(words.listed(ids), b"")

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, tokenizing only the words missing from this worker's cache."""
        encoded = words.dictionary_encode()
        indices = find_word_indices(self._known_words, encoded.dictionary)
        new_words = encoded.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._tokenized(new_words)])
        # No eviction is needed: frequent words are among the first that a worker sees.
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices[encoded.indices])

    def _tokenized(self, words: pa.Array) -> pa.Array:
        if not self._plain:
            return _encode_in_batches(self._encode_each, words)
        is_stem = self._plain.are_stems(words)
        stems = words.filter(is_stem)
        others = words.filter(~is_stem)
        ids = pa.concat_arrays(
            [
                _encode_in_batches(self._plain.encode, stems),
                _encode_in_batches(self._encode_each, others),
            ]
        )
        return ids.take(
            np.where(is_stem, is_stem.cumsum(), len(stems) + (~is_stem).cumsum()) - 1
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode the words in one tokenizer call, falling back to one call per word if the separator is ambiguous."""
        word_array = words.to_numpy(zero_copy_only=False)
        ids = np.array(self._ids((b" " + _SEPARATOR + b" ").join(word_array)), ID_TYPE)
        boundaries = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else None
        )
        if boundaries is None or len(boundaries) != len(words) - 1:
            return pa.array(
                [pack_token_ids(self._ids(word)) for word in word_array], pa.binary()
            )
        content_ids = np.delete(ids, boundaries)
        return _split_at_offsets(
            content_ids,
            np.append(boundaries - np.arange(len(boundaries)), len(content_ids)),
        )

    def _ids(self, text: bytes) -> list[int]:
        return _encode_text(self._tokenizer, text.decode(errors="replace"))


class _FastPathEncoder:
    """Fast path for typical words: a stem of `_LETTERS`, optionally followed by one `_PUNCTUATION` character.

    For these words, normalisation and pre-tokenization cost more than subword merging but amount to a per-character
    mapping. This class applies that mapping itself and passes stems directly to the tokenizer's model. All variants of
    a stem are tokenized together.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        normalise = tokenizer.normalizer.normalize_str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spellings = {
            ord(letter): "".join(part for part, _ in split(normalise(letter)))
            for letter in _LETTERS
        }
        self._spellings[ord(" ")] = " "
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._mark_ids = pa.array(
            [
                pack_token_ids(_encode_text(tokenizer, punct))
                for punct in (*_PUNCTUATION, "")
            ],
            pa.binary(),
        )

    @classmethod
    def suits(cls, tokenizer: Tokenizer) -> bool:
        """Check that the tokenizer marks word ends, ignores case, keeps letters together and splits off punctuation."""
        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            return False
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return False
        if any(
            set(token.content) <= {*_LETTERS, *_PUNCTUATION}
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        encoder = cls(tokenizer)
        return all(
            _encode_text(tokenizer, stem + punct)
            == encoder._merged(stem.encode().lower()) + _encode_text(tokenizer, punct)
            and encoder._ends_word[encoder._merged(stem.encode())].sum() == 1
            for stem in (*_LETTERS, _LETTERS)
            for punct in (*_PUNCTUATION, "")
        )

    def parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split fast-path words into ASCII-lowercased stems and punctuation token ids. Other words are unchanged."""
        texts = words.view(pa.string())
        is_eligible = pc.match_substring_regex(
            texts, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
        )
        stems = pc.if_else(
            is_eligible, pc.ascii_rtrim(pc.ascii_lower(texts), _PUNCTUATION), texts
        ).view(pa.binary())
        punct_indices = pc.index_in(
            pc.binary_slice(words, -1), pa.array(_PUNCTUATION, pa.binary())
        )
        is_trimmed = pc.less(pc.binary_length(stems), pc.binary_length(words))
        return stems, self._mark_ids.take(
            pc.if_else(is_trimmed, punct_indices, len(_PUNCTUATION))
        )

    @staticmethod
    def are_stems(words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(
            words.view(pa.string()), f"^[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)

    def encode(self, stems: pa.Array) -> pa.Array:
        ids = np.array(
            self._merged(b" ".join(stems.to_numpy(zero_copy_only=False))), ID_TYPE
        )
        return _split_at_offsets(ids, np.flatnonzero(self._ends_word[ids]) + 1)

    def _merged(self, stems: bytes) -> list[int]:
        stem_tokenizer = Tokenizer(self._tokenizer.model)
        stem_tokenizer.pre_tokenizer = WhitespaceSplit()
        return _encode_text(stem_tokenizer, stems.decode().translate(self._spellings))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    batches = (
        words.slice(start, _WORDS_PER_BATCH)
        for start in range(0, len(words), _WORDS_PER_BATCH)
    )
    return pa.chunked_array(map(encode, batches), pa.binary()).combine_chunks()


def _split_at_offsets(ids: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Split `ids` into a binary array with one element per exclusive end offset."""
    byte_offsets = np.append(0, end_offsets).astype(np.int32) * ID_TYPE.itemsize
    return pa.Array.from_buffers(
        pa.binary(),
        len(end_offsets),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
