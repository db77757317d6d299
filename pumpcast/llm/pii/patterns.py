"""Regex patterns for standard PII formats, and validation of their matches."""

import regex

KINDS = ("email", "ip", "card", "phone")

# The leading assertions do not affect the matches. They avoid retrying a long run at every position.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Allowed digit counts for each kind, in its standard format and in any format.
STANDARD_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
POSSIBLE_DIGIT_COUNTS = {"card": range(14, 20), "phone": range(8, 16)}

NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return `(kind, start, end)` for the leftmost matches that pass validation, grouped by kind."""
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(kind, match[0], STANDARD_DIGIT_COUNTS)
    ]


def is_valid(kind: str, value: str, digit_counts: dict[str, range]) -> bool:
    """Check a value's IP octets, digit count or Luhn checksum, as applicable to its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        octets = [
            octet.lstrip("0") for octet in NON_DIGIT_PATTERN.split(value) if octet
        ]
        return len(octets) == 4 and all(
            (len(octet), octet) <= (3, "255") for octet in octets
        )
    digits = NON_DIGIT_PATTERN.sub("", value)
    return len(digits) in digit_counts[kind] and (
        kind != "card" or luhn_remainder(digits) == 0
    )


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return (
        sum(map(int, undoubled))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in doubled)
    ) % 10
