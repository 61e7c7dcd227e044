"""Encode a text as a sparse feature vector of hashed words, structural statistics and hashed metadata."""

import math
import string
from collections.abc import Sequence
from zlib import crc32

import numpy as np

_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            string.ascii_uppercase.encode(),
            string.ascii_lowercase.encode(),
            string.digits.encode(),
            b".?",
            b",;:",
            b"!",
            b"#$%&*+<=>@[\\]^_`{|}~",
            b"\n",
            range(128, 256),
        )
    ],
    np.float64,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
_NUM_KNOTS = 12
_METADATA_BUCKETS = 2**10

# The largest feature space addressable by a 16-bit index.
NUM_FEATURES = 2**16

_METADATA_OFFSET = _NUM_STATISTICS * (_NUM_KNOTS + 1)
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS


def featurise(
    text: bytes, metadata: Sequence[str | None] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature indices and values for the full text. Word features are L2-normalised."""
    hashes = np.fromiter(
        map(crc32, words := text.lower().split()), np.int64, len(words)
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    stat_indices, stat_values = _encode_piecewise_linear(
        _compute_statistics(text, words, hashes, counts)
    )
    metadata_hashes = np.array(
        [crc32(f"{index}={value!r}".encode()) for index, value in enumerate(metadata)],
        np.int64,
    )
    indices = [
        stat_indices,
        _METADATA_OFFSET + metadata_hashes % _METADATA_BUCKETS,
        _WORD_OFFSET + unique_hashes % (NUM_FEATURES - _WORD_OFFSET),
    ]
    values = [
        stat_values / 2,
        np.full(len(metadata_hashes), 0.25),
        np.sqrt(counts / max(len(words), 1)),
    ]
    return np.concatenate(indices).astype(np.uint16), np.concatenate(values).astype(
        np.float32
    )


def _compute_statistics(
    text: bytes, words: list[bytes], hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute text statistics in [0, 1]. Byte-class ratios are usually small, so square roots separate them better."""
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line] or [b""]
    bigram_hashes = np.sort(hashes[:-1] * 31 + hashes[1:])
    byte_class_ratios = (
        _BYTE_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes
    )
    statistics = (
        math.log2(num_words) / 16,
        num_bytes / num_words / 20,
        np.count_nonzero(np.fromiter(map(len, words), np.int64, len(words)) <= 3)
        / num_words,
        len(counts) / num_words,
        counts.max(initial=0) / num_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / num_words,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / len(lines),
    )
    return np.clip(np.append(np.sqrt(byte_class_ratios), statistics), 0, 1)


def _encode_piecewise_linear(statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode each statistic as its value plus interpolation weights for its two knots, to allow nonlinear effects."""
    offsets = np.arange(_NUM_STATISTICS) * (_NUM_KNOTS + 1)
    position = statistics * (_NUM_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), _NUM_KNOTS - 2)
    indices = [offsets, offsets + 1 + lower_knot, offsets + 2 + lower_knot]
    return np.concatenate(indices), np.concatenate(
        [statistics, lower_knot + 1 - position, position - lower_knot]
    )
