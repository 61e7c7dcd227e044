"""Byte-level byte-pair encoding (BPE) and decoding, without a shuffle.

A regex splits each text into pre-tokens. Exact vocabulary matches are looked up with a minimal perfect hash; the rest
are merged from single bytes, lowest rank first, using a heap over a linked list. Token ids are stored in the training
shard format: a binary value of little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, when

from airtally.llm.columns import utf8
from airtally.llm.perfect_hash import PerfectHash
from airtally.llm.tasks import Columns, with_computed_columns
from airtally.llm.token_ids import ID_TYPE, pack_token_ids

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken splits using that version, so it treats them as symbols.
_RECENT_CODE_POINTS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 "
    "16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 "
    "1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_RECENT = (
    "["
    + regex.sub(r"(\w+) ?", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS)
    + "]"
)
_NEVER_ASSIGNED = "\uffff"

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 40


class Vocabulary:
    """BPE token ranks and their pre-tokenization regex. The ranks must include all 256 single bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        self._pattern = regex.compile(pattern)
        self._resolved = _PreTokenEncoder(dict(ranks))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        has_recent_chars = pc.match_substring_regex(texts.view(pa.string()), _RECENT)
        splits = map(self._split, texts.to_pylist(), has_recent_chars.to_pylist())
        return [
            b"".join(map(self._resolved.__getitem__, pre_tokens))
            for pre_tokens in splits
        ]

    def decode(self, encoded: list[bytes]) -> pa.Array:
        ids = np.minimum(
            np.frombuffer(b"".join(encoded), ID_TYPE), len(self._tokens) - 1
        )
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), b""
        )

    def _split(self, text_bytes: bytes, has_recent_chars: bool) -> list[str]:
        text = text_bytes.decode(errors="replace")
        if not has_recent_chars:
            return self._pattern.findall(text)
        matches = self._pattern.finditer(regex.sub(_RECENT, _NEVER_ASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize each full text into `ids` and `n_tokens`. With `verify`, also add the round-tripped bytes as `decoded`.

    Special token strings are treated as ordinary text. Null or empty text produces no ids, and a pre-token of n bytes
    takes O(n log n) time. Rows are encoded independently, including duplicates and rows with a null `doc_id`. Empty
    input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_vocab.value.encode(texts)
        return [ids, broadcast_vocab.value.decode(ids)] if verify else [ids]

    encoded_df = with_computed_columns(
        docs,
        [utf8()],
        encode_batch,
        "ids binary, decoded binary" if verify else "ids binary",
    )
    return encoded_df.withColumn(
        "n_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into the binary column `decoded`, which is null if the ids are null, truncated or out of vocabulary."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    has_valid_length = octet_length("ids") % ID_TYPE.itemsize == 0
    ids = when(has_valid_length, col("ids")).otherwise(lit(b""))
    decoded_df = with_computed_columns(
        df,
        [ids],
        lambda ids: [broadcast_vocab.value.decode(ids.to_pylist())],
        "decoded binary",
    )
    return decoded_df.withColumn("decoded", when(has_valid_length, col("decoded")))


class _PreTokenEncoder(dict):
    """Map pre-tokens to packed ids by lookup, falling back to BPE merges. Each worker caches short ones until full."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._hash = PerfectHash(ranks)
        self._entries = sorted(
            ranks.items(), key=lambda entry: self._hash.slot(entry[0])
        )

    def __missing__(self, pre_token: str) -> bytes:
        piece = pre_token.encode()
        token, rank = self._entries[self._hash.slot(piece)]
        ids = pack_token_ids(
            [rank] if token == piece else merge_bytes(piece, self._ranks)
        )
        if len(self) < _MAX_CACHE_ENTRIES and len(piece) <= _MAX_CACHED_LENGTH:
            self[pre_token] = ids
        return ids


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges until no adjacent pair forms a token, and return the resulting ranks. Ties merge leftmost first.

    Segments are identified by their start offset and linked through `next_start` and `prev_start`. A heap entry is
    stale unless its start and stop are still two links apart.
    """
    size, get_rank = len(piece), ranks.get
    tombstone = size + 1
    next_start = [*range(1, size + 2), tombstone]
    prev_start = list(range(-1, size))
    heap = [
        (rank, offset, offset + 2)
        for offset in range(size - 1)
        if (rank := get_rank(piece[offset : offset + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != stop:
            continue
        next_start[start], next_start[middle], prev_start[stop] = stop, tombstone, start
        if (
            start
            and (rank := get_rank(piece[(left_start := prev_start[start]) : stop]))
            is not None
        ):
            heappush(heap, (rank, left_start, stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : (right_stop := next_start[stop])]))
            is not None
        ):
            heappush(heap, (rank, start, right_stop))
    return [
        ranks[piece[start:stop]]
        for start, stop in enumerate(next_start)
        if stop != tombstone
    ]
