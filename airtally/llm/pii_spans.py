"""Locate PII in text: base spans matched by deterministic rules, and lower-confidence candidate spans.

Every search runs in linear time, even on text with long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "name", "address")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_CAPITALISED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}+"
_NUMERIC_CANDIDATES = {
    "ip": re.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    "card": re.compile(
        r"\b[0-9]{4}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})\b"
    ),
    "phone": re.compile(
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-]?)[0-9]{3,4}[ .-]?[0-9]{4}\b"
    ),
    "ssn": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "address": re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
}
_OBFUSCATED_AT = re.compile(r"[\[(](?:at|AT)[\])]")
_OBFUSCATED_EMAIL = re.compile(
    r"(?i)(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,8}"
)
_WORD_PAIR = re.compile(
    rf"({_CAPITALISED})(?=(?:(?<=Mr|Ms|Dr)\.|(?<=Mrs|Sra)\.|(?<=Prof)\.)? ({_CAPITALISED})\b)"
)
# Honorifics in English, German, French and Spanish.
TITLES = frozenset(
    "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra".split()
)


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def find_candidate_spans(text: str, base_spans: Iterable[Span]) -> list[Span]:
    """Return the spans that match the looser PII patterns and do not overlap any of `base_spans`."""
    candidates = list(_find_names(text))
    if _DIGIT.search(text):
        for kind, pattern in _NUMERIC_CANDIDATES.items():
            candidates += [
                Span(kind, *match.span()) for match in pattern.finditer(text)
            ]
    if _OBFUSCATED_AT.search(text):
        candidates += [
            Span("email", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        ]
    base_mask = bytearray(len(text))
    for _, start, end in base_spans:
        base_mask[start:end] = b"\x01" * (end - start)
    return [span for span in candidates if 1 not in base_mask[span.start : span.end]]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start and merge overlapping ones, keeping the kind of the first."""
    merged: list[Span] = []
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, KINDS.index(span.kind))
    ):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in `text` with a placeholder for its kind, e.g. `[EMAIL]`."""
    parts, position = [], 0
    for kind, start, end in merge_spans(spans):
        parts += [text[position:start], f"[{kind.upper()}]"]
        position = end
    return "".join([*parts, text[position:]])


def extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from the `@`, to avoid retrying at every offset of a long word."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if has_mailbox := start < domain.start():
            yield Span("email", start, domain.end())
        search_start = domain.end() if has_mailbox else domain.start()


def _find_names(text: str) -> Iterator[Span]:
    """Yield candidate names: two consecutive capitalised words, or one following a title."""
    for pair in _WORD_PAIR.finditer(text):
        if not text[max(pair.start() - 1, 0) : pair.start()].isalnum():
            yield Span(
                "name", pair.start(2 if pair[1].lower() in TITLES else 1), pair.end(2)
            )


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return (
        len(value) >= 13
        and 13 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15
