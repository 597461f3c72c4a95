"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also consume prefixes that never complete a match. Otherwise the regex
# engine would retry from each character, which takes quadratic time on a long prefix.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9][0-9]*(?P<rest>(?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _extract_digits(match: re.Match) -> str:
    return re.sub(r"[^0-9]", "", match[0])


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _is_ip(match: re.Match) -> bool:
    return bool(match["rest"]) and all(
        float(octet) <= 255 for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    return (
        len(match[0]) >= 14
        and 14 <= len(digits := _extract_digits(match)) <= 19
        and passes_luhn(digits)
    )


# One (required character, pattern, validator) rule per kind, in PATTERN_KINDS order.
_RULES = (
    ("@", _EMAIL, lambda match: match["rest"]),
    (".", _IP, _is_ip),
    ("", _CARD, _is_card),
    ("+", _PHONE, lambda match: 10 <= len(_extract_digits(match)) <= 15),
)


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each kind's leftmost non-overlapping matches, dropping invalid ones."""
    return [
        (kind, *match.span())
        for kind, (required_char, pattern, is_valid) in zip(PATTERN_KINDS, _RULES)
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match)
    ]
