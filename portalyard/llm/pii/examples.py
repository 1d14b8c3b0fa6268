"""Synthetic training examples for users without labeled data. All values are randomly generated, not real PII."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from portalyard.llm.pii.candidates import (
    CONTEXT_WORDS,
    MONTHS,
    STREET_WORDS,
    TITLES,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Each placeholder in a template is replaced by one random character from its character set.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "=": string.ascii_uppercase,
    "!": "!$%&*?_+#@",
    "^": string.ascii_uppercase + string.digits,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Maps each PII kind to its CONTEXT_WORDS key, its unambiguous templates, and its ambiguous templates, which only
# count as PII when preceded by a context keyword.
_PII_TEMPLATES = {
    "spelled_email": (
        "mail",
        [
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~.org",
            "~~~~## at ~~~~~ dot net",
            "~~~~ {at} ~~~~~~~.de",
        ],
        ["~~~~~~ at ~~~~~.com", "~~~~ @ ~~~~~~.edu"],
    ),
    "ipv6": (
        "host",
        [
            "2&&&:&&&&:&&&:&&&&:&&&&:&&:&&&&:&&&&",
            "2&&&:&&&::&&&&:&&&",
            "fe80::&&&&:&&&&:&&&&:&&&&",
        ],
        [],
    ),
    "card_like": (
        "card",
        [
            "4###.####.####.####",
            "4###############",
            "5###############",
            "5### #### #### ####",
            "37##-######-#####",
        ],
        [
            "################",
            "4###############",
            "#### #### #### ####",
            "####-####-####-####",
        ],
    ),
    "local_phone": (
        "phone",
        [
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%# #### ####",
            "0%##/#######",
        ],
        ["%#########", "%## ### ###", "%##-####", "0%### ######"],
    ),
    "national_id": (
        "person",
        ["1##-%#-%###", "4##-%#-%###", "5##-%#-%###"],
        ["3##%#%###", "2## %# %###"],
    ),
    "iban": (
        "bank",
        [
            "DE00 #### #### #### #### ##",
            "GB00^^^^##############",
            "FR00" + " ####" * 5 + " ###",
        ],
        [],
    ),
    "secret": (
        "secret",
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 40, "AIza#" + "*" * 34],
        ["#" + "&" * 39, "#" + "&" * 31, "#" + "&" * 63, "#" + "*" * 23],
    ),
}

# Hard negatives: values that match the candidate generators but are not PII.
_NON_PII_TEMPLATES = [
    "20##-0%-1#",
    "1#.0%.19##",
    "20##-0%-2# 1#:3#",
    "19## 19## 20##",
    "19##-20##",
    "## ### ###",
    "###.###.###",
    "#####.####",
    "978##########",
    "16###########",
    "1#:2#:4#",
    "~~~::add",
    "## ## ## ##",
    "#### ####",
    "#######",
    "#####-####",
    "AB## #### #### ####",
    "XK##############",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "###########",
    "~~~~~~-~~~~~~~-~~~~-20##-~~~~~",
    "~~~~~_~~~~~~~~_v#_~~~~~~",
    "~~~~~~~~~~~~~~~~~~~~#",
    "~~~~~ at ~~~~.~~~~~",
    "~~~~ at ##.##",
    "9##-00-####",
    "3##.###.###.###",
    "##.###.9##.##",
]

# Templates for phrase fields: values that only context distinguishes from ordinary words, and the context words.
_PART_TEMPLATES = {
    "name": [
        "=~~~ =~~~~~",
        "=~~~~~ =~~",
        "=~~ =. =~~~~~~",
        "=~~~~ =~~~-=~~~~",
        "=~~~~ =~~~ =~~~~~~",
        "=~~~ von =~~~~",
    ],
    "surname": ["=~~", "=~~~~", "=~~~~~~~", "=~~~-=~~~~"],
    "words": ["=~~ =~~~~~", "=~~~~~~~ =~~~~~~", "=~~~~~ =~~~ =~~~~~~", "=~~ =~~~"],
    "address": [
        "%# {road}",
        "% {road}, {surname}",
        "%### {words} {Street}",
        "%~ {road}",
        "{surname}straße %#",
    ]
    + [
        "{surname}weg %, ##### {surname}",
        "%# rue de la {surname}, ##### {surname}",
        "Calle {surname}, %#",
    ],
    "road": ["{surname} {Street}"],
    "birth_date": [
        "% {month} 19##",
        "{month} 1#, 19##",
        "1#. {month} 20##",
        "1#.0%.19##",
        "19##-0%-1#",
        "0%/2#/##",
    ],
    "secret": [
        "=~#~~#~~~!~",
        "~~~~~~#",
        "=~~~~~####!",
        "**#*****",
        "~!~~~#~~",
        "~~~~-~~~~~-~~~~~~",
        "#" + "*" * 250,
    ],
    "word": ["~~~", "~~~~~~", "~~~~~~~~", "=~~~", "~~~~~~~~~~~"],
    "Street": [word.title() for word in STREET_WORDS],
    "month": MONTHS,
    "title": [title + suffix for title in TITLES for suffix in ("", ".")],
    "password": [word for word in CONTEXT_WORDS["secret"].split() if word != "bearer"],
    "called": [
        variant
        for word in CONTEXT_WORDS["name"].split()
        for variant in (word, word.title())
    ],
    "born": [
        variant
        for word in CONTEXT_WORDS["birth"].split()
        for variant in (word, word.title())
    ],
    "plain": ["the", "in", "of", "on", "by", "since", "updated", "date:"],
}

_PHRASE_FRACTION = 1 / 3

# A field written as {field:kind} is labeled as PII of that kind.
_PHRASE_TEMPLATES = [
    "{called}: {name:name}",
    "{called} {name:name},",
    "{called} is {name:name}.",
    "{called},\n{name:name}",
    "{title} {name:name}",
    "{title} {surname:name}",
    "{name:name}, {address:address}",
    "{plain} {address:address}",
    "{name:name}, {address:address}, {born} {birth_date:birth_date}",
    "{name:name} ({born} {birth_date:birth_date})",
    "{born}: {birth_date:birth_date}",
    "{born} on {birth_date:birth_date}.",
    "{password}: {secret:secret}",
    "{password}={secret:secret}",
    "{password} is {secret:secret}.",
    '{password} = "{word:secret}"',
    "{password}: '{secret:secret}'",
    "{plain} {words}",
    "{plain} {name},",
    "{words}: {name}",
    "{plain} {road}",
    "{plain} {birth_date}",
    "{birth_date} {words}",
    "{password} is {word}",
    "{password}: {word} {word}",
    "{called} {word} {plain} {words}",
    "{plain} {words} 12",
    "3 {words}",
    "{surname} 2, {surname}",
    "{password} is 2",
]

_FILLER_WORDS = (
    "the a of and to in is was for with on at by this my our your her his please see and und der la de el"
).split()


def _fill_template(template: str, rng: random.Random) -> str:
    return "".join(rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in template)


def _set_check_digits(kind: str, value: str, valid: bool) -> str:
    """Return ``value`` with its check digits set, if its kind has any. ``valid`` only affects card numbers."""
    if kind == "card_like":
        candidates = (value[:-1] + digit for digit in value[-1] + string.digits)
        return next(
            candidate
            for candidate in candidates
            if passes_luhn(extract_digits(candidate)) == valid
        )
    return (
        f"{value[:2]}{98 - iban_remainder(value):02d}{value[4:]}"
        if kind == "iban"
        else value
    )


def _random_filler_text(rng: random.Random) -> str:
    def random_word() -> str:
        templates = [rng.choice(_FILLER_WORDS), "~" * rng.randint(4, 9), "%~#"]
        return _fill_template(rng.choices(templates, [10, 10, 3])[0], rng)

    return " ".join(random_word() for _ in range(rng.randint(0, 6)))


def _random_context(context: str | None, rng: random.Random) -> tuple[str, str]:
    """Return a random prefix and suffix to place around a value."""
    if context is None:
        return rng.choice([("", ""), ("", ""), ("", "."), ("", ","), ('"', '"')])
    separator, suffix = rng.choice(
        [
            (" ", ""),
            (": ", ""),
            (" is ", "."),
            (" number ", ""),
            (' = "', '"'),
            ("=", ""),
        ]
    )
    return rng.choice(CONTEXT_WORDS[context].split()) + separator, suffix


def _append_phrase(
    template: str, rng: random.Random, text: str = "", is_shape: bool = False
) -> tuple[str, list[Span]]:
    """Render ``template``, append it to ``text``, and return the result with the spans of its PII fields."""
    spans = []
    for literal, field, kind, _ in string.Formatter().parse(template):
        text += _fill_template(literal, rng) if is_shape else literal
        value = (
            _append_phrase(rng.choice(_PART_TEMPLATES[field]), rng, is_shape=True)[0]
            if field
            else ""
        )
        spans += [Span(kind, len(text), len(text) + len(value))] * bool(kind)
        text += value
    return text, spans


def generate_synthetic_examples(
    n: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``n`` short texts with their PII spans. Over a third are hard negatives that contain no PII."""
    rng = random.Random(seed)
    for _ in range(n):
        if rng.random() < _PHRASE_FRACTION:
            text, spans = _append_phrase(
                rng.choice(_PHRASE_TEMPLATES),
                rng,
                f"{_random_filler_text(rng)} ".lstrip(),
            )
            yield f"{text} {_random_filler_text(rng)}", spans
            continue
        kind = rng.choice(list(_PII_TEMPLATES))
        context, unambiguous, ambiguous = _PII_TEMPLATES[kind]
        template = rng.choice(
            rng.choice([unambiguous, ambiguous or unambiguous, _NON_PII_TEMPLATES])
        )
        if template in _NON_PII_TEMPLATES:
            context = rng.choice([None, "harmless"])
            is_pii = False
            value = _fill_template(template, rng)
        else:
            context = rng.choice(
                [context, None]
                if template in unambiguous
                else [context, context, None, None, "harmless"]
            )
            is_pii = template in unambiguous or context not in (None, "harmless")
            value = _set_check_digits(
                kind, _fill_template(template, rng), valid=template in unambiguous
            )
        prefix, suffix = _random_context(context, rng)
        before = f"{_random_filler_text(rng)} {prefix}".lstrip()
        text = f"{before}{value}{suffix} {_random_filler_text(rng)}"
        use_uppercase = rng.random() < 0.1 and not re.match(
            "[a-z]{2,3}[-_]|AIza", value
        )
        yield text.upper() if use_uppercase else text, [
            Span(kind, len(before), len(before) + len(value))
        ] * is_pii
