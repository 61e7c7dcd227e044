"""Weak labeling functions. Each applies one heuristic to a candidate and votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from airtally.llm.pii_spans import TITLES, Span, extract_digits, passes_luhn

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4
_WORD = re.compile(r"[^\W\d_]+")


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase lookup lists of common English, German, French and Spanish entries. Override for better coverage."""

    given_names: frozenset[str] = _word_set(
        "alice ana andrea andrew anna anne antonio barbara bob camille carlos carmen charles christopher claire daniel "
        "david elena elizabeth emily emma francisco françois hans isabel jacques james jane javier jean jennifer "
        "jessica john josé joseph juan julia jürgen karen klaus laura linda lisa louis lucía lukas manuel maria marie "
        "mark mary maría matthew michael michel monika nicolas olivia patricia paul peter pierre richard robert "
        "sabine sarah sophie stefan susan thomas ursula william wolfgang"
    )
    family_names: frozenset[str] = _word_set(
        "anderson becker bernard brown chen clark davis doe dubois dupont durand fernández fischer garcia garcía "
        "gonzález harris hernández hoffmann jackson johnson jones kim laurent lee lefebvre leroy lewis lópez martin "
        "martínez meyer miller moore moreau müller nguyen patel pérez robinson rodríguez schmidt schneider schulz "
        "singh smith sánchez taylor thompson wagner walker wang weber williams wilson"
    )
    street_words: frozenset[str] = _word_set(
        "allee ave avenida avenue blvd boulevard calle court drive lane place platz rd road rue square st straße "
        "street terrace way weg"
    )
    impersonal_words: frozenset[str] = _word_set(
        "and association avenue bank call city college commons company contact corporation council county creative "
        "dear department foundation from general group hello inc institute international lake license ltd national new "
        "north office policy public river road school service society software south states street the this united "
        "university version"
    )
    top_level_domains: frozenset[str] = _word_set(
        "at be ca ch co com de edu es eu fr gov info io it mx net nl org uk us"
    )
    bank_countries: frozenset[str] = _word_set(
        "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se"
    )
    # Card number prefixes of the major payment networks.
    card_prefixes: tuple[str, ...] = (
        "34",
        "37",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
    )


# Standard formats for each kind of PII.
_FORMAT_PATTERNS = {
    "email": re.compile(r".+(?:@|[\[(]at[\])]).+[A-Za-z]{2}", re.IGNORECASE),
    "ip": re.compile(r"[0-9.]{7,15}|(?:\w+:){7}\w+|(?=.*\d)(?:\w+:)+(?::\w+)+"),
    "card": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}"),
    "phone": re.compile(r"\+.{10,}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
    "ssn": re.compile(r"\d{3}-\d{2}-\d{4}"),
}
# Context words that indicate each kind of PII, followed by those that indicate a non-PII number.
_CUES = {
    "email": _word_set("contact correo courriel email kontakt mail write"),
    "ip": _word_set("address client host ip ipv login"),
    "card": _word_set("card carte credit debit karte kreditkarte tarjeta"),
    "phone": _word_set(
        "call cell fax mobile phone reach tel telefon telephone teléfono téléphone"
    ),
    "ssn": _word_set("security social ssn"),
    "iban": _word_set("account compte cuenta iban konto"),
    "name": TITLES
    | _word_set("author contact dear name nom nombre patient regards signed sincerely"),
    "address": _word_set("address adresse dirección live lives resides ship"),
}
_NEGATIVE_CUES = _word_set(
    "build invoice isbn item model order ref reference serial sku ticket tracking version"
)
_UNISSUED_SSN = re.compile(r"(?:000|666|9..)-..-....|...-00-....|...-..-0000")
_NUMBER_BEFORE = re.compile(r"\d[ ./-]\Z")
_NUMBER_AFTER = re.compile(r"[./-]\d| \d{4}\b")


class Mention(NamedTuple):
    """A span's `value` with its surrounding context and the lowercased words that precede it."""

    kind: str
    value: str
    before: str
    after: str
    leading: list[str]
    words: list[str]

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        kind, start, end = span
        value = text[start:end]
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        preceding_words = _WORD.findall(before.lower())[-_CONTEXT_WORDS:]
        return cls(
            kind,
            value,
            before,
            text[end : end + _CONTEXT_CHARACTERS],
            preceding_words,
            _WORD.findall(value.lower()),
        )


def usual_layout(mention: Mention, _: Gazetteer) -> int:
    return int(
        mention.kind in _FORMAT_PATTERNS
        and bool(_FORMAT_PATTERNS[mention.kind].fullmatch(mention.value))
    )


def check_digits(mention: Mention, _: Gazetteer) -> int:
    if mention.kind == "card":
        return _to_vote(passes_luhn(extract_digits(mention.value)))
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        return _to_vote(
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    return -int(mention.kind == "ssn" and bool(_UNISSUED_SSN.fullmatch(mention.value)))


def part_of_a_longer_number(mention: Mention, _: Gazetteer) -> int:
    adjacent_number = _NUMBER_BEFORE.search(mention.before) or _NUMBER_AFTER.match(
        mention.after
    )
    return -int(mention.value[0].isdigit() and bool(adjacent_number))


def given_name(mention: Mention, gazetteer: Gazetteer) -> int:
    return int(mention.kind == "name" and mention.words[0] in gazetteer.given_names)


def family_name(mention: Mention, gazetteer: Gazetteer) -> int:
    return int(mention.kind == "name" and mention.words[-1] in gazetteer.family_names)


def impersonal_word(mention: Mention, gazetteer: Gazetteer) -> int:
    has_non_name_word = any(
        word in gazetteer.impersonal_words or word in TITLES for word in mention.words
    )
    return -int(mention.kind == "name" and has_non_name_word)


def listed_part(mention: Mention, gazetteer: Gazetteer) -> int:
    match mention.kind:
        case "email":
            return int(not gazetteer.top_level_domains.isdisjoint(mention.words[-1:]))
        case "card":
            return _to_vote(mention.value.startswith(gazetteer.card_prefixes))
        case "iban":
            return _to_vote(mention.words[0] in gazetteer.bank_countries)
        case "address":
            return _to_vote(not gazetteer.street_words.isdisjoint(mention.words))
    return 0


def cue(mention: Mention, _: Gazetteer) -> int:
    preceding_words = (
        mention.leading[-2:] if mention.kind == "name" else mention.leading
    )
    return int(not _CUES[mention.kind].isdisjoint(preceding_words))


def counter_cue(mention: Mention, _: Gazetteer) -> int:
    return -int(not _NEGATIVE_CUES.isdisjoint(mention.leading[-2:]))


def _to_vote(is_pii: bool) -> int:
    return 1 if is_pii else -1


# Pattern, gazetteer and context labelers, each mapped to its prior accuracy.
LABELERS: dict[Callable[[Mention, Gazetteer], int], float] = {
    usual_layout: 0.85,
    check_digits: 0.98,
    part_of_a_longer_number: 0.9,
    given_name: 0.85,
    family_name: 0.85,
    impersonal_word: 0.95,
    listed_part: 0.8,
    cue: 0.85,
    counter_cue: 0.95,
}
