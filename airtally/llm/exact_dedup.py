"""Two-pass exact deduplication with a Bloom filter.

The first pass builds a filter of possibly duplicated digests. In the second, only rows that match the filter are
shuffled and compared by digest; all others skip the shuffle.

Texts are equal if they are identical after collapsing each run of whitespace to one space. Null text is treated as
empty, and texts are hashed in full regardless of length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from airtally.llm.bloom import MAX_WORDS, BloomFilter
from airtally.llm.columns import temp_column_name, text_or_empty
from airtally.llm.joins import join_salted
from airtally.sources.scratch import materialize

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's binary SHA-256 `digest` for each input row.

    `keep_id` is the smallest id among equal texts. Identical rows each count in `group_size` and get the same `kept`
    value. A row with a null id is kept only if every id in its group is null. Empty input returns no rows.
    """
    digests = materialize(
        docs.select("doc_id", _text_digest().alias("digest")), "digests"
    )
    unique, candidates = BloomFilter.of_repeats(
        digests, "digest", max_filter_words
    ).split(digests, "digest")
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = join_salted(
        candidates,
        materialize(groups, "copies"),
        "digest",
        "group_size",
        "doc_id",
        "inner",
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Deduplicate `docs` by text, keeping all columns of the row with the smallest id (nulls last).

    Ties on both id and text are broken arbitrarily. Map-side aggregation keeps one row per group in each task before
    the shuffle.
    """
    digest_col = temp_column_name("digest")
    hashed = docs.withColumn(digest_col, _text_digest())
    unique, candidates = BloomFilter.of_repeats(
        hashed, digest_col, max_filter_words
    ).split(hashed, digest_col)
    sort_key = struct(col("doc_id").isNull(), col("doc_id"))
    candidate_rows = candidates.select(
        digest_col, struct("*").alias("row"), sort_key.alias("precedence")
    )
    deduplicated = (
        candidate_rows.groupBy(digest_col)
        .agg(min_by("row", "precedence").alias("row"))
        .select("row.*")
    )
    return unique.union(deduplicated).drop(digest_col)


def _text_digest() -> Column:
    return unhex(sha2(regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256))
