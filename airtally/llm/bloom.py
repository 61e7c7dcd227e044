"""Blocked Bloom filters that let most rows skip a shuffle.

Each key sets one bit per byte of a single 64-bit word, so a probe takes one lookup. Only words that can match are stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from airtally.llm.columns import temp_column_name
from airtally.llm.tasks import Columns, map_batches
from airtally.operators.skew import shuffle_parallelism
from airtally.sources.scratch import materialize

MAX_WORDS = 2**22

_WORDS_PER_SHARD = 2**19
_PARTS = ("words", "once", "twice")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `size` words, stored as rows of `word` (index) and `bits` (bitmask).

    The filter is broadcast, so it is folded to at most `max_words`, which must be a power of two. Above about five keys
    per word the false positive rate rises, but there are never false negatives.
    """

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every value of `key`."""
        return cls._folded(
            df.select(
                _word_index(key, max_words).alias("word"), _bit_mask(key).alias("bits")
            ),
            max_words,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the duplicate values of `key`.

        Each task builds two partial filters, tracking bits set at least once and at least twice. These are sized for
        the whole input, so they are shuffled without their empty words and merged per shard.
        """
        num_words = 2 ** (df.count() // 2).bit_length()
        num_shards = max(
            num_words // _WORDS_PER_SHARD, shuffle_parallelism(df.sparkSession)
        )
        partial_filters_df = map_batches(
            df.select(
                _word_index(key, num_words).alias("word"), _bit_mask(key).alias("bits")
            ),
            lambda batches: _build_partial_filters(batches, num_shards),
            "shard long, " + ", ".join(f"{name} array<long>" for name in _PARTS),
        )
        merged_df = partial_filters_df.groupBy("shard").applyInArrow(
            _merge_shard, "word long, bits long"
        )
        return cls._folded(merged_df, min(num_words, max_words))

    @classmethod
    def _folded(cls, words: DataFrame, num_words: int) -> "BloomFilter":
        if num_words.bit_count() != 1:
            raise ValueError(
                f"a filter's number of words must be a power of two, not {num_words}"
            )
        folded_df = words.groupBy(pmod("word", lit(num_words)).alias("word")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialize(folded_df, "bloom"), num_words)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose `key` is definitely absent and those where it may be present, without a shuffle."""
        word_col = temp_column_name("word")
        bits_col = temp_column_name("bits")
        probed_df = df.join(
            broadcast(self.words.toDF(word_col, bits_col)),
            _word_index(key, self.size) == col(word_col),
            "left",
        )
        might_contain = _bit_mask(key).bitwiseAND(bitwise_not(bits_col)).eqNullSafe(0)
        return probed_df.filter(~might_contain).drop(
            word_col, bits_col
        ), probed_df.filter(might_contain).drop(word_col, bits_col)


def _word_index(key: str, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words))


def _bit_mask(key: str) -> Column:
    key_hash = xxhash64(lit("bits"), key)
    bit_positions = (
        shiftright(key_hash, 3 * byte).bitwiseAND(7).cast("int") + 8 * byte
        for byte in range(8)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[Columns]:
    for batch in batches:
        words, bits = (column.to_numpy() for column in batch.columns)
        merged = _merge_words(words, bits, np.zeros_like(bits))
        order = np.argsort(merged[0] % num_shards, kind="stable")
        shard_ids, starts = np.unique(merged[0][order] % num_shards, return_index=True)
        offsets = np.append(starts, len(order))
        yield shard_ids, *(
            pa.ListArray.from_arrays(offsets, array[order]) for array in merged
        )


def _merge_shard(filters: pa.Table) -> pa.Table:
    words, _, seen_twice = _merge_words(
        *(filters[name].combine_chunks().flatten().to_numpy() for name in _PARTS)
    )
    can_match = seen_twice.view(np.uint8).reshape(-1, 8).all(axis=1)
    return pa.table({"word": words[can_match], "bits": seen_twice[can_match]})


def _merge_words(
    words: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge entries pairwise until one remains per word. Bits set in both entries of a pair are marked as seen twice."""
    order = np.argsort(words)
    words, seen_once, seen_twice = words[order], seen_once[order], seen_twice[order]
    while len(
        right := np.flatnonzero(
            (np.arange(len(words)) - np.searchsorted(words, words)) % 2
        )
    ):
        left = right - 1
        seen_twice[left] |= seen_twice[right] | (seen_once[left] & seen_once[right])
        seen_once[left] |= seen_once[right]
        words, seen_once, seen_twice = (
            np.delete(array, right) for array in (words, seen_once, seen_twice)
        )
    return words, seen_once, seen_twice
