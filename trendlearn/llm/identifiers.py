"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Identifier(NamedTuple):
    """A PII match with code point offsets. ``entity`` is the same for all formats of a value."""

    kind: str
    start: int
    end: int
    entity: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _normalise_ip_address(value: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(value: str) -> str | None:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return None
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0 else None
    )


def _normalise_phone_number(value: str) -> str | None:
    digits = _extract_digits(value)
    return digits if 9 <= len(digits) <= 15 else None


class _Rule:
    """A regex and a ``normaliser`` that returns a match's canonical form, or None if it is invalid.

    ``required_char`` occurs in every match. If the pattern starts with a repeated character class,
    pass it as ``leading_class``: searches then start only where a run of it begins, and stay linear.
    """

    def __init__(
        self,
        pattern: str,
        normaliser: Callable,
        required_char: str = "",
        leading_class: str = "",
    ):
        self.canonical = normaliser
        self.needs = required_char
        self.here = re.compile(pattern)
        self.further = re.compile(
            f"(?<!{leading_class}){pattern}" if leading_class else pattern
        )

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the leftmost non-overlapping matches."""
        pos = 0 if self.needs in text else len(text)
        while match := self.here.match(text, pos) or self.further.search(text, pos):
            yield match
            pos = match.end()


_RULES = {
    "email": _Rule(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        str.lower,
        "@",
        "[A-Za-z0-9._%+-]",
    ),
    "ip": _Rule(
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _normalise_ip_address, ".", "[0-9]"
    ),
    "card": _Rule(r"[0-9]([\x20-]?[0-9])+", _normalise_card_number),
    "phone": _Rule(r"\+[0-9][\x20().0-9-]+[0-9]", _normalise_phone_number, "+"),
}
KINDS = tuple(_RULES)

# A text without any of these characters cannot contain an identifier.
PREFILTER_PATTERN = "[0-9@]"


def find_identifiers(text: str) -> list[Identifier]:
    """Return identifiers ordered by start, then kind. Matches that fail validation are not retried."""
    identifiers = [
        Identifier(kind, *match.span(), f"{kind}:{value}")
        for kind, rule in _RULES.items()
        for match in rule.matches(text)
        if (value := rule.canonical(match[0]))
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)
