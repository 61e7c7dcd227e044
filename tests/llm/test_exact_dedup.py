"""Tests for exact deduplication and the Bloom filters that avoid shuffling unique rows."""

import pytest
from pyspark.sql.functions import lit

from airtally.llm.bloom import BloomFilter
from airtally.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates
from tests.llm.corpora import documents, to_sorted_tuples, add_conflicting_columns

LONG_TEXT = "word " * 100_000
ROWS = [
    (5, "a  b\tc"),
    (3, "a b\r\nc"),
    (4, " a b c"),
    (6, "A b c"),
    (8, None),
    (9, ""),
    (7, "same"),
    (7, "same"),
    (None, "same"),
    (None, "nameless"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
]


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys = spark.range(0, 50_000, numPartitions=7).union(
        spark.range(0, 50_000, 50, numPartitions=3)
    )
    keys = keys.union(spark.range(20_000).select(lit(0).cast("long")))
    non_candidates, candidates = BloomFilter.of_repeats(keys, "id").split(keys, "id")
    assert non_candidates.filter("id % 50 = 0").count() == 0
    assert candidates.filter("id % 50 <> 0").count() < 250
    assert non_candidates.count() + candidates.count() == keys.count()


def test_non_candidate_rows_are_not_shuffled(spark):
    keys = spark.range(100)
    non_candidates, _ = BloomFilter.of_keys(keys.limit(5), "id").split(keys, "id")
    assert (
        "Exchange hashpartitioning"
        not in non_candidates._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "filter_words", [2**20, 1], ids=["roomy filter", "saturated filter"]
)
def test_groups_by_whitespace_normalised_text(spark, filter_words):
    groups = find_duplicate_groups(
        add_conflicting_columns(documents(spark, ROWS)), filter_words
    ).drop("digest")
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (4, 6, 10, 11, None)]
    pairs = [(5, 3, 2, False), (3, 3, 2, True), (8, 8, 2, True), (9, 8, 2, False)]
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        [*singletons, *pairs, (7, 7, 3, True), (7, 7, 3, True), (None, 7, 3, False)]
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = add_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        add_conflicting_columns(
            documents(spark, [ROWS[n] for n in (1, 2, 3, 4, 6, 9, 10, 11)])
        )
    )


def test_handles_skewed_duplicate_groups(spark):
    groups = find_duplicate_groups(
        documents(spark, [(n, f"text {n}" if n % 3 else "copy") for n in range(3000)])
    ).drop("digest")
    assert to_sorted_tuples(groups) == to_sorted_tuples(
        (n, n, 1, True) if n % 3 else (n, 0, 1000, n == 0) for n in range(3000)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )
