"""Exact corpus word counts, and unigram scoring of texts with add-one smoothing.

A text's tokens are its ASCII-lowercased words followed by an end marker. Frequent words are looked up in a broadcast
table of bounded size to avoid a shuffle; all other words are joined with the full table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    size,
    when,
    zeroifnull,
)

from airtally.functions.shapes import alias_columns
from airtally.llm.columns import utf8
from airtally.llm.joins import join_salted
from airtally.llm.tasks import Columns, map_batches, slice_batches
from airtally.llm.words import WORD_SLICE_BYTES, Words, find_word_indices
from airtally.sources.scratch import materialize

LOOKUP_SCHEMA = "n_words long, log_counts double, rare_words array<binary>"

_END_MARKER = b""
_MAX_FREQUENT_WORD_LENGTH = 40


@dataclass(frozen=True)
class WordCounts:
    """Rows of `word` and `count`, split into `frequent` and `rare` tables, with corpus-wide totals."""

    frequent: pa.Table
    rare: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, docs_df: DataFrame, max_frequent: int) -> "WordCounts":
        partial_df = map_batches(
            docs_df.select(utf8()), _count_words, "word binary, count long"
        )
        counts_df = materialize(
            partial_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
        )
        end_marker_count = F.sum(
            when(col("word") == lit(_END_MARKER), col("count")).otherwise(0)
        )
        aggs = {"words": count("*"), "tokens": F.sum("count"), "ends": end_marker_count}
        buckets = sorted(
            counts_df.groupBy(_log2_count_bucket()).agg(*alias_columns(aggs)).collect(),
            reverse=True,
        )
        num_frequent_buckets = sum(
            n_words <= max_frequent
            for n_words in accumulate(row.words for row in buckets)
        )
        is_frequent = _log2_count_bucket().isin(
            [row.octave for row in buckets[:num_frequent_buckets]]
        )
        is_frequent &= octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
        totals = (
            sum(row[name] for row in buckets) for name in ("ends", "tokens", "words")
        )
        return cls(
            counts_df.filter(is_frequent).toArrow().combine_chunks(),
            counts_df.filter(~is_frequent),
            *totals
        )

    def complete(self, lookups_df: DataFrame) -> DataFrame:
        """Compute `n_tokens`, `n_known`, `train_tokens` and `base_score` from a unique `row` and `LOOKUP_SCHEMA`."""
        rare_words_df = lookups_df.select("row", explode("rare_words").alias("word"))
        matched_df = join_salted(
            rare_words_df, self.rare, "word", "count", "row", "inner"
        )
        sums_df = matched_df.groupBy("row").agg(
            count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("logs")
        )
        n_tokens = col("n_words") + 1
        log_counts = col("log_counts") + zeroifnull("logs") + math.log10(self.ends + 1)
        return lookups_df.join(sums_df, "row", "left").select(
            "row",
            n_tokens.alias("n_tokens"),
            (
                col("n_words")
                - size("rare_words")
                + zeroifnull("found")
                + int(self.ends > 0)
            ).alias("n_known"),
            lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * math.log10(self.tokens + self.distinct + 1)).alias(
                "base_score"
            ),
        )


def look_up_frequent_words(words: Words, frequent: pa.Table) -> Columns:
    """Return each text's `LOOKUP_SCHEMA` columns: word count, summed frequent-word log counts and unmatched words."""
    counts = np.append(frequent["count"].to_numpy(), 0)[
        find_word_indices(frequent["word"], words.distinct)
    ]
    return (
        np.diff(words.offsets),
        words.summed(np.log10(counts + 1)),
        words.only(counts == 0).listed(words.distinct),
    )


def _log2_count_bucket() -> Column:
    return floor(log2("count")).alias("octave")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, 2 * WORD_SLICE_BYTES):
        words = Words.of(batch.column(0), lower=True)
        counts = np.bincount(words.places, minlength=len(words.distinct))
        yield words.distinct.filter(counts > 0), counts[counts > 0]
        yield [_END_MARKER], [len(batch)]
