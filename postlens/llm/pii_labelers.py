"""Candidate PII spans and the weak labeling functions that vote on them.

Loose patterns generate candidates. A labeler votes 1 for PII, -1 for not PII, or 0 to abstain.
No labeler is trusted on its own: `pii` learns a weight for each.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from postlens.llm.pii_rules import Span, extract_digits


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given names and surnames, street types, mail hosts and access key prefixes.
_NAMES = _word_set(
    "ahmed alice ana anna barbara bob carlos carmen chen claire daniel david elizabeth emily emma "
    "fatima hans james jane jean jennifer john jose josé juan julia klaus laura linda luis maria "
    "maría marie mary michael mohammed olivia patricia paul peter pierre priya richard robert "
    "sarah sophie susan thomas wei william "
    "davis dubois fernandez fischer garcia garcía gonzalez johnson jones kumar lopez lópez martin "
    "martinez meyer miller moreau müller nguyen patel rodriguez schmidt schneider singh smith "
    "taylor wang weber williams wilson zhang"
)
_STREETS = _word_set(
    "ave avenida avenue blvd boulevard calle drive lane rd road rue straße street"
)
_MAIL_HOSTS = _word_set(
    "aol com edu gmail gmx hotmail icloud net org outlook proton yahoo"
)
_KEY_PREFIXES = _word_set("aiza akia asia gho ghp ghs glpat pk sk xoxb xoxp")

# Words indicating that a phrase names a public entity rather than a person.
_PUBLIC_WORDS = _word_set(
    "airport bank city college commons company county foundation gmbh hospital inc institute "
    "licence license ltd museum public saint san school software states university"
)
# Context words indicating that the following number or code is unlikely to be PII.
_NEGATIVE_CUES = _word_set(
    "build checksum commit digest doi example hash invoice isbn issn md order part release "
    "revision serial sha sku uuid version"
)
_PHONE_CUES = _word_set(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_MAIL_CUES = _word_set("contact correo courriel email mail reach write")
_ACCOUNT_CUES = _word_set(
    "account bank card compte cuenta iban konto mastercard passport visa"
)
_ADDRESS_CUES = _word_set(
    "address adresse client dirección host ip live lives login ship"
)

_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_CONTEXT_CHARS = 40
_LETTERS = re.compile(r"[^\W\d_]+")


class _PiiKind(NamedTuple):
    """Candidate pattern and labeler settings for one kind of PII.

    `hints` is a prefilter: `loose` runs only on texts containing a hint, which skips most texts.
    """

    loose: re.Pattern | None = None
    strict: Callable[[str], object] | None = None
    gazetteer: frozenset[str] = frozenset()
    cues: frozenset[str] = frozenset()
    hints: tuple[str, ...] = tuple(string.digits)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _format_matcher(pattern: str) -> Callable[[str], object]:
    return re.compile(pattern).fullmatch


# The first four kinds are already validated by `pii_rules`. Earlier kinds take priority on overlap.
KINDS = {
    "email": _PiiKind(strict=bool, gazetteer=_MAIL_HOSTS, cues=_MAIL_CUES),
    "ip": _PiiKind(strict=bool, cues=_ADDRESS_CUES),
    "card": _PiiKind(strict=bool, cues=_ACCOUNT_CUES),
    "phone": _PiiKind(strict=bool, cues=_PHONE_CUES),
    "national_id": _PiiKind(
        re.compile(r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        _format_matcher(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
        cues=_word_set("insurance security ssn tax taxpayer"),
    ),
    "account": _PiiKind(
        re.compile(
            r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,29})\b"
        ),
        _is_iban,
        cues=_ACCOUNT_CUES,
    ),
    "birth_date": _PiiKind(
        re.compile(r"\b[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}\b"),
        cues=_word_set("birth birthday born dob geboren nacida nacido naissance née"),
    ),
    "local_phone": _PiiKind(
        re.compile(
            r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])(?:[0-9][ .-]?){5,9}[0-9]\b"
        ),
        _format_matcher(
            r"(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9]( \d\d){4}"
        ),
        cues=_PHONE_CUES,
    ),
    "ipv6": _PiiKind(
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _format_matcher(r"\w+(:\w+){7}|\w{4}(:\w+)*::\w+(:\w+)*"),
        cues=_ADDRESS_CUES,
    ),
    "secret": _PiiKind(
        re.compile(
            r"(?<![\w+-])(?=[\w+-]{8})(?=[0-9_+-]*+[A-Za-z])[A-Za-z_+-]*+[0-9][\w+-]*+"
        ),
        _format_matcher(
            r"A[KS]IA[0-9A-Z]{16}|gh[ops]_\w{36}|[ps]k[_-][\w-]{20,}|[0-9a-f]{32,}"
        ),
        _KEY_PREFIXES,
        _word_set("apikey auth bearer credential key passwd password pwd secret token"),
    ),
    "street_address": _PiiKind(
        re.compile(
            rf"\b[0-9]{{1,5}},?(?: rue| avenue| calle)?(?: {_CAPITALISED}){{1,4}}\b"
        ),
        gazetteer=_STREETS,
        cues=_ADDRESS_CUES,
    ),
    "masked_email": _PiiKind(
        re.compile(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)\w+)+"
        ),
        gazetteer=_MAIL_HOSTS,
        cues=_MAIL_CUES,
        hints=("at]", "at)"),
    ),
    "name": _PiiKind(
        re.compile(rf"{_CAPITALISED}(?: (?:[A-Z]\. )?{_CAPITALISED}){{1,3}}\b"),
        _format_matcher(r"\w+ [A-Z]\. \w+"),
        _NAMES,
        _word_set(
            "author dear dr frau herr madame monsieur mr mrs ms name señor señora signed"
        ),
        hints=(" ",),
    ),
}
_HINTS = {kind.hints for kind in KINDS.values()}


class _Mention(NamedTuple):
    """Labeler input for a span: its kind, text, words and preceding context words."""

    kind: _PiiKind
    value: str
    words: frozenset[str]
    context: frozenset[str]


def _label_strict_format(mention: _Mention) -> int:
    return int(bool(mention.kind.strict and mention.kind.strict(mention.value)))


def _label_placeholder(mention: _Mention) -> int:
    digits = extract_digits(mention.value)
    is_placeholder = len(digits) >= 8 and (
        len(set(digits)) == 1 or digits in "01234567890"
    )
    return -(is_placeholder or "xxxx" in mention.value.lower())


def _label_gazetteer_match(mention: _Mention) -> int:
    return int(bool(mention.words & mention.kind.gazetteer))


def _label_public_word(mention: _Mention) -> int:
    return -bool(mention.words & _PUBLIC_WORDS)


def _label_positive_cue(mention: _Mention) -> int:
    return int(bool(mention.context & mention.kind.cues))


def _label_negative_cue(mention: _Mention) -> int:
    return -bool(mention.context & _NEGATIVE_CUES)


# Two pattern-based, two gazetteer-based and two context-based labelers.
LABELERS = {
    "strict_format": _label_strict_format,
    "placeholder": _label_placeholder,
    "listed_word": _label_gazetteer_match,
    "public_word": _label_public_word,
    "cue_before": _label_positive_cue,
    "counter_cue_before": _label_negative_cue,
}
TRAITS = ("is_long", "is_mostly_digits", "is_quoted", "is_assigned")


class Evidence(NamedTuple):
    """Features of a span: one vote per entry in `LABELERS` and one flag per entry in `TRAITS`."""

    kind: str
    votes: tuple[int, ...]
    traits: tuple[bool, ...]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield the spans matching the loose patterns, in `KINDS` order."""
    matched_hints = {hints for hints in _HINTS if any(hint in text for hint in hints)}
    for name, kind in KINDS.items():
        if kind.loose and kind.hints in matched_hints:
            yield from (
                Span(name, *match.span()) for match in kind.loose.finditer(text)
            )


def collect_evidence(text: str, span: Span) -> Evidence:
    """Apply every labeler to a span and compute its `TRAITS` flags."""
    value = text[span.start : span.end]
    preceding = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    words = _LETTERS.findall(value.lower())
    context = _LETTERS.findall(preceding.lower())[-3:]
    mention = _Mention(KINDS[span.kind], value, frozenset(words), frozenset(context))
    traits = (
        len(value) >= 20,
        2 * len(extract_digits(value)) > len(value),
        preceding.endswith(('"', "'")),
        preceding.rstrip(" \"'").endswith((":", "=")),
    )
    return Evidence(
        span.kind, tuple(labeler(mention) for labeler in LABELERS.values()), traits
    )
