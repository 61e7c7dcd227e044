"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jobs
from airtally.llm.label_model import estimate_reliabilities
from airtally.llm.pii import SpanClassifier
from airtally.llm.pii_labelers import Mention
from airtally.llm.pii_spans import Span, find_base_spans, find_candidate_spans
from airtally.llm.tables import read_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    add_conflicting_columns,
)


def passes_luhn_check(digits: list[str]) -> bool:
    weighted = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}
FRAGMENTS = [
    " ",
    *"a é 🙂 @ . - + ( 0 1. 25 256 a.b @a.b 1.2.3 4111111111111111".split(),
]

NONSTANDARD_PII_CASES = [
    ("Call me on (555) 010-4477 today.", "Call me on [PHONE] today."),
    ("Write to ana.k [at] example [dot] org.", "Write to [EMAIL]."),
    ("My SSN is 123-45-6789.", "My SSN is [SSN]."),
    ("Pay to DE89 3704 0044 0532 0130 00 soon.", "Pay to [IBAN] soon."),
    ("Contact Mary Jane Smith or Dr. Okonkwo.", "Contact [NAME] or Dr. [NAME]."),
    ("They live at 12 Maple Street now.", "They live at [ADDRESS] now."),
    ("From 2001:db8::8a2e:370:7334 again.", "From [IP] again."),
    ("Both 4111111111111111 and 🙂 a@b.co went.", "Both [CARD] and 🙂 [EMAIL] went."),
]
PII_FREE_TEXTS = [
    "This work is licensed under the GNU General Public License, version 3.",
    "Order 555-010-4477 shipped on 2024-01-02 at 12:30:45 from New York.",
    "The counter read 4111111111111112 and 300.1.2.3, or 1700000000.",
    "In 1999 Great Britain had 12 Large Parks.",
]


def find_expected_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_match_reference_rules(text):
    assert find_base_spans(text) == find_expected_pii_spans(text)


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "+1", "a@", "@a.b", "Aa", "Aa Bb ", "a(at)", "ab:"]
)
def test_repetitive_input_does_not_take_quadratic_time(piece):
    text = piece * 50_000 + "@ 1"
    start_time = time.process_time()
    find_candidate_spans(text, find_base_spans(text))
    assert time.process_time() - start_time < 3


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.9, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        labels
        * np.where(rng.random((40_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool), np.full(4, 0.75)
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


@pytest.mark.parametrize(
    "is_trained", [True, False], ids=["learnt from the corpus", "learnt from nothing"]
)
def test_redacts_nonstandard_pii_and_preserves_clean_texts(
    spark, corpus_dir, is_trained
):
    classifier = SpanClassifier.fit(
        read_documents(spark, corpus_dir) if is_trained else documents(spark, [])
    )
    cases = NONSTANDARD_PII_CASES + [
        (text, text) for text in PII_FREE_TEXTS + EDGE_CASE_TEXTS
    ]
    redacted = classifier.redact(
        add_conflicting_columns(
            documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
        )
    )
    assert [row.text for row in redacted.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


def test_classifier_learns_new_name_from_context_cue(spark):
    """The known name establishes the cue's reliability, so the cue provides a weak label for the unknown name."""
    train_rows = [
        (
            n,
            f"signed {('John Smith', 'Zuri Okonkwo')[n % 2]} {generate_text(n, 3).lower()}",
        )
        for n in range(600)
    ]
    trained, untrained = (
        SpanClassifier.fit(documents(spark, rows)) for rows in (train_rows, [])
    )
    seen, unseen = (
        Mention.of(f"we met {name} too", Span("name", 7, 19))
        for name in ("Zuri Okonkwo", "Blue Lantern")
    )
    assert trained.reliabilities["cue"] > untrained.reliabilities["cue"]
    assert trained.chance(seen) > trained.chance(unseen) and untrained.chance(
        seen
    ) == untrained.chance(unseen)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "a@b.co"), (1, "a@b.co"), (None, "a@b.co"), (2, None)])
    )
    classifier = SpanClassifier.fit(docs)
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in classifier.find(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(n, [("email", 0, 6, True)]) for n in (1, 1, None)] + [(2, [])]
    )
    assert classifier.find(documents(spark, [])).collect() == []


def test_job_keeps_all_base_spans_and_flags_few_other_documents(
    spark, corpus_dir, corpus_texts
):
    result = jobs.personal_data(spark, corpus_dir).collect()
    assert len(result) == len(corpus_texts)
    for row in result:
        spans = find_expected_pii_spans(corpus_texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
    assert sum(bool(row.spans) and not any(row[1:5]) for row in result) <= 2
