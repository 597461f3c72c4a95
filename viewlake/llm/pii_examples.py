"""Synthetic examples for training the PII tagger on unannotated corpora.

Synthetic values are injected into background text. Each appears once in a template that identifies
its kind and is then repeated without context. Hard negatives are injected the same way using non-PII
templates, so bare mentions can only be classified through their link to the templated mention.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from random import Random

from viewlake.llm.pii_patterns import passes_luhn, find_pattern_spans

# An example is a text with its (kind, start, end) spans; a segment is a substring with an optional label.
Example = tuple[str, list[tuple[str, int, int]]]
_LabelledSegment = tuple[str, str | None]

_THINGS_PER_EXAMPLE = 8
_PLAIN_THINGS_PER_EXAMPLE = 3
_WORDS_PER_EXAMPLE = 150

# English, German, French and Spanish templates that introduce each kind of PII.
_POSITIVE_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "Author: {}",
        "signed by {}",
        "Herr {}",
        "Frau {}",
        "ich heiße {}",
        "Monsieur {}",
        "Madame {}",
        "je m'appelle {}",
        "Señor {}",
        "Señora {}",
        "me llamo {}",
    ),
    "phone": (
        "phone {}",
        "Phone: {}",
        "Tel. {}",
        "mobile {}",
        "fax {}",
        "call me at {}",
        "Telefon {}",
        "teléfono {}",
    ),
    "card": (
        "card {}",
        "Card: {}",
        "card number {}",
        "Visa {}",
        "Kreditkarte {}",
        "carte {}",
        "tarjeta {}",
    ),
    "secret": (
        'token = "{}"',
        "token: {}",
        "password: {}",
        'password = "{}"',
        "api_key={}",
        "secret {}",
        "Bearer {}",
    ),
    "email": ("{}", "mail {}", "<{}>"),
    "ip": ("{}", "from {}", "host={}"),
}
# Templates for hard negatives: non-PII values with the same format.
_NEGATIVE_TEMPLATES = {
    "name": (
        "{}",
        "{}",
        "{}",
        "in {}",
        "the {}",
        "at {}",
        "by {}",
        "it is {}",
        "Title: {}",
        "Nr. {}",
        "de {}",
    ),
    "phone": ("{}", "{}", "order {}", "Invoice: {}", "order number {}", "at {}"),
    "card": ("{}", "{}", "tracking number {}", "ISBN {}", "Serial: {}"),
    "secret": ("{}", "commit {}", 'checksum = "{}"', "id={}", "sha256: {}"),
    "figure": (
        "{}",
        "{}",
        "version {}",
        "in {}",
        "page {}",
        "card {}",
        "phone {}",
        "token {}",
    ),
}
# Cue phrases that precede a name or secret of any format.
CUES = tuple(
    sorted(
        {
            tuple(re.findall(r"\w+", template.partition("{}")[0].lower()))
            for template in _POSITIVE_TEMPLATES["name"] + _POSITIVE_TEMPLATES["secret"]
        }
    )
)
# A plain word (no uppercase letters or digits) counts as PII only after an unambiguous cue.
_POSITIVE_PLAIN_TEMPLATES = {
    "name": (
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "my name is {}",
        "Name: {}",
        "Author: {}",
        "ich heiße {}",
        "je m'appelle {}",
        "me llamo {}",
    ),
    "secret": (
        'token = "{}"',
        "token: {}",
        "password: {}",
        'password = "{}"',
        "api_key={}",
    ),
}
_NEGATIVE_PLAIN_TEMPLATES = {
    "name": (
        "Dear {},",
        "signed by {}",
        "Herr {}",
        "Frau {}",
        "Monsieur {}",
        "Madame {}",
        "Señor {}",
        "Señora {}",
        "name {}",
        "author {}",
    ),
    "secret": ("token {}", "password {}", "secret {}", "bearer {}"),
}
# Built-in background text, in case the corpus has few usable lines.
_PLAIN_LINES = (
    "The report was read on Monday, and nobody had a question about it.",
    "It is not far from the station. We can walk there if the weather holds.",
    "She lost her phone. Then the card was gone too. The secret of the trade is patience.",
    "Der Bericht liegt seit gestern auf dem Tisch, und niemand hat ihn gelesen.",
    "Le rapport est arrivé hier. Personne ne l'a encore lu.",
    "El informe llegó ayer. Nadie lo ha leído todavía.",
)


def _word(rng: Random) -> str:
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiouyéö") for _ in range(6)
    )
    return "".join(syllables)[: rng.randint(3, 11)]


def _random_number(rng: Random, *formats: str) -> str:
    return re.sub("0", lambda _: rng.choice(string.digits), rng.choice(formats))


def _generate_value_variants(kind: str, rng: Random) -> list[str]:
    """Return a synthetic value followed by its alternative surface forms."""
    match kind:
        case "name":
            parts = [
                _word(rng).capitalize() for _ in range(rng.choice([1, 2, 2, 2, 3]))
            ]
            if rng.random() < 0.1:
                parts[0] += "-" + _word(rng).capitalize()
            return [
                " ".join(parts),
                parts[0],
                parts[-1],
                parts[-1],
                parts[-1].upper(),
                parts[-1].lower(),
            ]
        case "phone":
            formats = (
                "000-000-0000",
                "(000) 000-0000",
                "000.000.0000",
                "0000 000000",
                "00 00 00 00 00",
                "0000000000",
            )
            number = _random_number(rng, "", "", "+0 ", "+00 ") + _random_number(
                rng, *formats
            )
            return [number, re.sub(r"^\+\d+ ", "", number), re.sub("[.-]", "", number)]
        case "card":
            number = _random_number(
                rng, "0000 0000 0000 000", "0000-0000-0000-000", "000000000000000"
            )
            check_digit = next(
                digit
                for digit in string.digits
                if passes_luhn(re.sub(r"\D", "", number) + digit)
            )
            number += rng.choice([check_digit, *rng.sample(string.digits, 2)])
            return [number, number.replace("-", "")]
        case "secret":
            alphabet = rng.choice(
                [
                    "0123456789abcdef",
                    "0123456789ABCDEF",
                    string.ascii_letters + string.digits,
                ]
            )
            return [
                "".join(rng.choices(alphabet, k=rng.randint(8, 48)))
                + rng.choice(string.digits)
            ]
        case "email":
            return [
                f"{_word(rng)}{_random_number(rng, '.00', '_x', 'a', '0')}@mail{_random_number(rng, '', '0')}.example"
            ]
        case "ip":
            return [".".join(str(rng.randrange(256)) for _ in range(4))]
    return [
        _random_number(
            rng,
            "0",
            "00",
            "000",
            "0000",
            "0.0",
            "0.00.0",
            "0000-00-00",
            "00:00",
            "000.000.9000.0",
        )
    ]


def _generate_mentions(rng: Random, is_plain: bool) -> list[list[_LabelledSegment]]:
    """Generate the ordered mentions of one synthetic entity. The templated mention usually comes first."""
    positive, negative = (
        (_POSITIVE_PLAIN_TEMPLATES, _NEGATIVE_PLAIN_TEMPLATES)
        if is_plain
        else (_POSITIVE_TEMPLATES, _NEGATIVE_TEMPLATES)
    )
    templates = rng.choice([positive, negative, negative])
    kind = rng.choice(["name", "name", "name", *templates])
    variants = [_word(rng)] if is_plain else _generate_value_variants(kind, rng)
    label = (
        kind
        if templates is positive
        or (kind in _POSITIVE_TEMPLATES and find_pattern_spans(variants[0]))
        else None
    )
    mentions = [
        [(rng.choice(variants), label)]
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6]))
    ]
    prefix, suffix = rng.choice(templates[kind]).split("{}")
    templated_mention = [(prefix, None), (variants[0], label), (suffix, None)]
    mentions.insert(
        rng.choice([0, 0, rng.randint(0, len(mentions)), len(mentions)]),
        templated_mention,
    )
    return [
        [*segments, (rng.choice([" ", " ", " ", ". ", ", ", "\n"]), None)]
        for segments in mentions
    ]


def _generate_example(lines: Sequence[str], rng: Random) -> Example:
    # Occasionally use uppercase or title-case background text so capitalization alone does not imply a name.
    apply_case = rng.choices([str, str.upper, str.title], weights=[30, 1, 1])[0]
    words = re.findall(r"\S+\s+", apply_case("\n".join(lines)) + "\n")[
        -_WORDS_PER_EXAMPLE:
    ]
    sentence_starts = [
        0,
        *(
            position
            for position, word in enumerate(words[:-1], 1)
            if word.endswith((". ", "\n"))
        ),
    ]
    insertions = defaultdict(list)
    for is_plain in [False] * _THINGS_PER_EXAMPLE + [True] * _PLAIN_THINGS_PER_EXAMPLE:
        mentions = _generate_mentions(rng, is_plain)
        positions = sorted(
            rng.choice(rng.choice([sentence_starts, range(len(words))]))
            for _ in mentions
        )
        for position, segments in zip(positions, mentions):
            insertions[position] += [(f"{_word(rng)} ", None)] * bool(
                insertions[position]
            ) + segments

    text, spans = "", []
    for position, word in enumerate(words):
        for segment, kind in [*insertions[position], (word, None)]:
            if kind:
                spans.append((kind, len(text), len(text) + len(segment)))
            text += segment
    return text, spans


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, lines_per_example: int = 3
) -> Iterator[Example]:
    """Yield ``num_examples`` deterministic (text, spans) examples, using lines from ``texts`` as background.

    Lines containing a digit or ``@`` are excluded because they may hold unlabelled PII.
    """
    rng = Random(0)
    usable_lines = (
        [
            line
            for line in text.splitlines()
            if line.strip() and not re.search("[0-9@]", line)
        ]
        for text in texts
    )
    backgrounds = [lines for lines in usable_lines if lines]
    for index in range(num_examples):
        corpus_lines = backgrounds[index] if index < len(backgrounds) else []
        yield _generate_example(
            [
                *rng.sample(corpus_lines, min(len(corpus_lines), lines_per_example)),
                *rng.sample(_PLAIN_LINES, 2),
            ],
            rng,
        )
