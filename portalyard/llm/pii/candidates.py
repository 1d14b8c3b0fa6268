"""Rule-based PII detection, plus candidate generation and feature extraction for the PII classifier.

Every pattern runs in linear time. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A character range in a text, labeled with its PII kind."""

    kind: str
    start: int
    end: int


RULE_BASED_KINDS = ("email", "ip", "card", "phone")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_CREDENTIAL = r"(?i:key|token|secret|pass(?:word|wort|wd|phrase|code|e)?|pwd|pin|contraseña)[\"' ]{0,2}(?:[=:]|\bis )"

_LOCAL_PART_REVERSED = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if the IBAN is valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv4(text: str) -> bool:
    return all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255"
        for octet in (p.lstrip("0") for p in text.split("."))
    )


def _is_card(text: str) -> bool:
    return 12 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_loopback
    except ValueError:
        return False


def _is_national_id(text: str) -> bool:
    """Return whether a nine-digit value could be a valid US Social Security number."""
    area, group, serial = (digits := extract_digits(text))[:3], digits[3:5], digits[5:]
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def find_rule_based_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats.

    Matches are leftmost and non-overlapping within each kind. A match that fails validation is dropped without
    retrying a shorter one.
    """
    spans, last_email_end = [], 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_REVERSED.match(
            text, last_email_end, domain.start()
        ):
            spans.append(
                Span("email", local_part.start(), last_email_end := domain.end())
            )
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ipv4),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


class CandidateGenerator(NamedTuple):
    """Generates a candidate from the first capture group of each match of a permissive ``pattern``.

    ``is_valid`` is only a feature, not a filter. ``sign`` is a much faster RE2 prefilter: ``pattern`` can only match
    texts that also match ``sign``.
    """

    kind: str
    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    sign: str = "[0-9]"


_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
# API key prefixes of widely used services.
_KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_", "xoxb-", "AIza")

# Honorifics, street types and month names in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Madame Monsieur Sr Sra Señor Señora".split()
)
STREET_WORDS = (
    "street st road rd avenue ave lane ln drive court place way boulevard blvd close terrace crescent square"
    " straße strasse str weg platz gasse allee rue chemin calle avenida plaza paseo"
).split()
MONTHS = (
    "January February March April May June July August September October November December"
    " Januar Februar März Mai Juni Juli Oktober Dezember"
    " janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
    " enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()

_NAME = rf"(?:{_CAPITAL}['’]|Ma?c)?{_CAPITAL}{_SMALL}++(?:-{_CAPITAL}{_SMALL}++)?"
_FULL_NAME = rf"{_NAME}(?: {_CAPITAL}\.| von| van| de| del| da)? {_NAME}"
_NAMES = rf"{_NAME}(?:[ -]{_NAME}){{0,3}}"
_HOUSE = r"\d{1,5}[A-Za-z]?"
_TWO_NAMES = rf"{_CAPITAL}{_SMALL}+ (?:[a-z]{{2,3}} )?{_CAPITAL}"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_STREET = f"(?i:{'|'.join(STREET_WORDS)})"
_STREET_PREFIX = rf"{_STREET}(?: (?:de|du|des|del|la|los|las))*+ (?:[ld]['’])?"
_TOWN = rf"(?:, (?:\d{{4,5}} )?{_NAME}(?: {_NAME})?)?"
_MONTH = rf"(?i:{'|'.join(dict.fromkeys(month[:3] for month in MONTHS))})\w{{0,7}}\.?"
_DAY = r"\d\d?(?:st|nd|rd|th|er|\.)?"
_YEAR = r"(?:1[89]|20)\d\d"


def _has_only_names(text: str) -> bool:
    words = text.lower().split()
    return all(
        keywords.isdisjoint(words) for keywords in _CONTEXT_SETS
    ) and not _contains_street_word(text)


def _contains_street_word(text: str) -> bool:
    return any(
        word in STREET_WORDS or word.endswith(_STREET_SUFFIXES)
        for word in _WORD.findall(text.lower())
    )


# A pattern inside a lookahead is tried at every offset, so its candidates may overlap.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        re.compile(
            rf"(?ai)(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{2,63}}+){{1,4}})"
        ),
        lambda text: text.lower().endswith(
            ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "io")
        ),
        r"(?i:@|\b(?:at|dot)[\])}]| dot | at [a-z0-9-]+\.[a-z0-9-])",
    ),
    CandidateGenerator(
        "ipv6",
        re.compile(r"(?ai)(?<![\w:])([0-9a-f]{0,4}+(?::[0-9a-f]{0,4}+){2,7})(?![\w:])"),
        _is_ipv6,
        ":[0-9A-Fa-f]{0,4}:",
    ),
    CandidateGenerator(
        "card_like",
        re.compile(
            r"(?a)(?<![\w.])(?=(\d{13,19}|\d{4}([ .-])\d{4}\2\d{4}\2\d{4}|\d{4}([ .-])\d{6}\3\d{5})(?!\w))"
        ),
        _is_card,
    ),
    CandidateGenerator(
        "local_phone",
        re.compile(
            r"(?a)(?<![\w+(.-])(?=((?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,8}(?:[ .-]\d{2,4}){0,3})(?!\w))"
        ),
        lambda text: 10 <= len(extract_digits(text)) <= 11,
    ),
    CandidateGenerator(
        "national_id",
        re.compile(r"(?a)(?<![\w.-])(\d{3}([ -]?)\d\d\2\d{4})(?!\w|-\d)"),
        _is_national_id,
    ),
    CandidateGenerator(
        "iban",
        re.compile(r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b"),
        lambda text: iban_remainder(text) == 1,
    ),
    CandidateGenerator(
        "secret",
        re.compile(r"(?a)(?<![\w-])(?=[A-Za-z_-]*+\d)([\w-]{20,}+)"),
        lambda text: text.startswith(_KEY_PREFIXES),
    ),
    CandidateGenerator(
        "secret",
        re.compile(rf"""{_CREDENTIAL} ?["']?([^\s"']*[^\s"'.,;])"""),
        lambda text: text.startswith(_KEY_PREFIXES),
        _CREDENTIAL,
    ),
    CandidateGenerator(
        "name",
        re.compile(rf"(?<![\w'’-])(?=({_FULL_NAME})\b)"),
        _has_only_names,
        _TWO_NAMES,
    ),
    CandidateGenerator(
        "name",
        re.compile(rf"(?<![\w'’-])(?=({_NAME} {_FULL_NAME})\b)"),
        _has_only_names,
        _TWO_NAMES,
    ),
    CandidateGenerator(
        "name", re.compile(rf"\b{_TITLE}({_NAME})\b"), _has_only_names, _TITLE
    ),
    CandidateGenerator(
        "address",
        re.compile(rf"(?<![\w.,-])({_HOUSE},? (?:{_STREET_PREFIX})?{_NAMES}{_TOWN})"),
        _contains_street_word,
        rf"{_HOUSE},? (?:{_CAPITAL}|{_STREET} )",
    ),
    CandidateGenerator(
        "address",
        re.compile(
            rf"(?<![\w-])(?={_CAPITAL})(?=((?:{_STREET_PREFIX})?{_NAMES}\.?,? {_HOUSE}\b{_TOWN}))"
        ),
        _contains_street_word,
        rf"{_CAPITAL}{_SMALL}+\.?,? [0-9]",
    ),
    CandidateGenerator(
        "birth_date",
        re.compile(
            rf"\b(?=[\dA-Z])(\d{{1,4}}[-./]\d\d?[-./]\d{{1,4}}"
            rf"|(?:{_DAY} (?:de |of )?{_MONTH}|{_MONTH} {_DAY}),? (?:de )?{_YEAR})\b"
        ),
        lambda text: bool(re.search(_YEAR, text)),
        rf"\d[-./]\d\d?[-./]\d| {_YEAR}",
    ),
)
# RE2 prefilter: a text that does not match it cannot contain a span of any kind.
PREFILTER_PATTERN = "|".join(
    dict.fromkeys(generator.sign for generator in CANDIDATE_GENERATORS)
)
LEARNED_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS)
)

# Context keywords that indicate a PII kind or a non-PII number, in English, German, French and Spanish.
CONTEXT_WORDS = {
    "mail": "mail email contact write reach kontakt courriel correo",
    "host": "ip host address client login from adresse dirección",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "person": "ssn social security taxpayer",
    "bank": "iban account bank transfer konto compte cuenta",
    "secret": "key apikey token secret password passwd passphrase passcode pass pwd pin bearer"
    " passwort passe contraseña",
    "title": " ".join(TITLES).lower(),
    "name": "name named dear patient customer employee applicant tenant signed sincerely regards attn nom nombre",
    "birth": "born birth birthday birthdate dob geboren geb geburtsdatum né née naissance nacido nacida nacimiento",
    "harmless": "order invoice isbn serial tracking ref part version build commit sha md5 checksum total id date page",
}

_CONTEXT_SETS = [frozenset(words.split()) for words in CONTEXT_WORDS.values()]
_CONTEXT_CHARACTERS, _NEAR_WORDS = 48, 3
_STREET_SUFFIXES = ("straße", "strasse", "str", "weg", "platz", "gasse", "allee")
_WORD = re.compile(r"[^\W_]+")
_DIGIT_RUN = re.compile("[0-9]+")
_NAME_BEFORE = re.compile(rf"{_NAME} \Z")
_NAME_AFTER = re.compile(f" {_NAME}")
# Matches a street address, birth date, email address or phone number following a person's name.
_TRAILING_PERSONAL_DETAILS = re.compile(
    rf",? [(<]?(?:(?i:{CONTEXT_WORDS['birth'].replace(' ', '|')})\b|[\w.+-]+@|\+\d)"
    rf"|[,\n] ?(?=[^,\n]*(?:, )?\d)[^,\n]*?(?:\b{_STREET}|{'|'.join(_STREET_SUFFIXES)})\b"
)
_DATE = re.compile(
    r"(?:19|20)\d\d[-./][01]?\d[-./][0-3]?\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d"
)


def generate_candidates(
    text: str, generators: Sequence[CandidateGenerator] = CANDIDATE_GENERATORS
) -> Iterator[tuple[Span, list[float]]]:
    """Yield each generator's candidate spans with their feature vectors."""
    for generator in generators:
        for match in generator.pattern.finditer(text):
            span = Span(generator.kind, *match.span(1))
            yield span, [
                *_format_features(match[1], generator),
                *_context_features(text, span),
            ]


def _format_features(value: str, generator: CandidateGenerator) -> list[float]:
    digit_run_lengths = [len(run) for run in _DIGIT_RUN.findall(value)] or [0]
    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *(generator.kind == kind for kind in LEARNED_KINDS),
        generator.is_valid(value),
        len(value),
        sum(digit_run_lengths),
        sum(digit_run_lengths) / len(value),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        max(digit_run_lengths),
        int(extract_digits(value)[:1] or -1),
        sum(map(str.isupper, value)) / len(value),
        value.isalpha(),
        *map(value.count, " -._("),
        any(bracket in value for bracket in "[({"),
        -sum(freq * math.log2(freq) for freq in char_frequencies),
        bool(_DATE.match(value)),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    preceding_words = _WORD.findall(before.lower())[-_NEAR_WORDS:]
    return [
        *(not keywords.isdisjoint(preceding_words) for keywords in _CONTEXT_SETS),
        before.endswith(("'", '"')),
        before.rstrip("'\" ").endswith(("=", ":")),
        before.endswith("/"),
        any(map(str.isdigit, before[-2:])),
        any(map(str.isdigit, after[:2])),
        any(
            not keywords.isdisjoint(preceding_words[-1:]) for keywords in _CONTEXT_SETS
        ),
        bool(_NAME_BEFORE.search(before)),
        bool(_NAME_AFTER.match(after)),
        bool(_TRAILING_PERSONAL_DETAILS.match(after)),
    ]
