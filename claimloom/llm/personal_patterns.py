"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each pattern yields its leftmost non-overlapping matches. A match that fails validation is dropped without
trying a shorter one. Every search runs in time linear in the text length.
"""

import re

PATTERN_KINDS = ("email", "ip", "card", "phone")

_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
# Anchoring at the start of a digit sequence finds the same matches without repeatedly rescanning it.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")

Span = tuple[str, int, int]


def find_pattern_spans(text: str) -> list[Span]:
    """Return the kind, start and exclusive end (in code points) of each match, ordered by kind and then start."""
    spans = _find_email_spans(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_email_spans(text: str) -> list[Span]:
    """Match each domain first, then scan backwards for the local part, to avoid rescanning long words."""
    spans, search_start = [], 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            spans.append(("email", start, domain.end()))
            search_start = domain.end()
        else:
            search_start = domain.start()
    return spans


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
