"""Tests for removing lines that occur in many documents."""

from airtally.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    add_conflicting_columns,
)


def test_drops_case_and_whitespace_variants_and_preserves_line_order(spark):
    rows = [
        (1, "Menu\nfirst\n menu \nsecond"),
        (2, "third\n\nMENU\r"),
        (3, "menu"),
        (4, "twice\ntwice\ntwice\n"),
    ]
    assert to_sorted_tuples(
        drop_common_lines(
            add_conflicting_columns(documents(spark, rows)), min_documents=3
        )
    ) == [
        (1, 4, 2, "first\nsecond"),
        (2, 3, 1, "third\n"),
        (3, 1, 1, ""),
        (4, 4, 0, "twice\ntwice\ntwice\n"),
    ]


def test_min_length_is_measured_in_code_points(spark):
    cleaned = drop_common_lines(
        documents(spark, [(1, "éé\n🙂🙂🙂"), (2, "éé\n🙂🙂🙂")]),
        min_documents=2,
        min_length=3,
    )
    assert to_sorted_tuples(cleaned) == [(1, 2, 1, "éé"), (2, 2, 1, "éé")]


def test_rows_with_duplicate_or_null_ids_are_cleaned_without_inflating_document_frequency(
    spark,
):
    rows = [
        (1, "ad\nrare"),
        (1, "ad\nrare"),
        (1, "rare\nad"),
        (None, "rare\nad"),
        (2, "ad"),
    ]
    expected = [(1, 2, 1, "rare")] * 3 + [(None, 2, 1, "rare"), (2, 1, 1, "")]
    assert to_sorted_tuples(
        drop_common_lines(documents(spark, rows), min_documents=2)
    ) == to_sorted_tuples(expected)


def test_drops_line_shared_by_all_documents(spark):
    cleaned = drop_common_lines(
        documents(spark, [(n, f"footer\nbody {n}\nfooter") for n in range(500)])
    )
    assert to_sorted_tuples(cleaned) == to_sorted_tuples(
        (n, 3, 2, f"body {n}") for n in range(500)
    )


def test_preserves_edge_case_texts(spark):
    expected = [
        (n, (text or "").count("\n") + 1, 0, text or "")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert to_sorted_tuples(
        drop_common_lines(documents(spark, list(enumerate(EDGE_CASE_TEXTS))))
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
