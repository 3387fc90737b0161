"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

# Pattern-detected kinds, then tagger-only kinds. Spans with the same start sort in this order.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")


class Span(NamedTuple):
    """A PII span over code points [`start`, `end`). `by_pattern` is false for tagger detections."""

    kind: str
    start: int
    end: int
    by_pattern: bool


# Group 1 captures the match. If it fails at the start of a run, the branch after `|` consumes the
# run. No later position in that run can match, and retrying each would take quadratic time.
_PATTERNS = {
    "email": r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+",
    "ip": r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]+)|[0-9]+",
    "card": r"([0-9](?:[ -]?[0-9])++)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}

# Cheap prefilters: each matches a substring present in every valid match of its kind.
_PREFILTER_PATTERNS = {"email": "@", "ip": r"\.[0-9]", "card": "", "phone": r"\+"}

# Numbers with an area code but no country code: parenthesised, North American, or trunk prefix 0.
_LOCAL_PHONE_FORMATS = (
    r"(?:1[ .-]?)?\((?:[0-9]{2,3}|0[0-9]{3,4})\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"(?:1[ .-])?[0-9]{3}[ ./-][0-9]{3}[ .-][0-9]{4}",
    r"0[1-9][0-9]{1,3}[ /-][0-9]{6,8}",
    r"0[1-9][0-9]?[ -][0-9]{4}[ -][0-9]{4}",
    r"0[1-9][0-9]{2,3}[ -][0-9]{3}[ -][0-9]{3,4}",
    r"(?<![0-9] )0[1-9](?:[ .][0-9]{2}){4}(?! [0-9]{2}\b)",
)
_LOCAL_PHONE_PATTERN = rf"(?=[0-9(])(?<![\w+])(?<![0-9][.-])(?:{'|'.join(_LOCAL_PHONE_FORMATS)})\b(?![.-][0-9])"

# Stricter patterns used as evidence by the tagger. With adjacent numbers, the patterns above match
# greedily into the next number and fail validation; these stop at the end of the value. Secrets
# are access keys, identified by their vendors' documented prefixes.
_STRICT_PATTERNS = {
    "card": r"[3-6](?<![\w-].)(?:[0-9]{13,18}|[0-9]{3}(?:[ -][0-9]{4}){3})\b",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    "secret": r"\b(?:A[KS]IA[0-9A-Z]{16}\b|(?:gh[opsu]_|xox[abp]-|sk_live_|AIza)[\w-]{20,})",
}

# A text that fails this prefilter cannot match any of the PII patterns above.
PII_PREFILTER_PATTERN = f"[@0-9]|{_STRICT_PATTERNS['secret']}"


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, dropping invalid ones."""
    return [
        Span(kind, *match.span(), True)
        for kind, pattern in _PATTERNS.items()
        if re.search(_PREFILTER_PATTERNS[kind], text)
        for match in re.finditer(pattern, text)
        if match[1] and _is_valid(kind, match[1])
    ]


def find_strict_spans(text: str) -> list[Span]:
    """Return valid strict-pattern matches. All but phone numbers need the tagger's confirmation."""
    return [
        Span(kind, *match.span(), False)
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if _is_valid(kind, match[0])
    ]


def find_local_phones(text: str) -> list[Span]:
    """Return the spans of phone numbers that have an area code but no country code."""
    matches = re.finditer(_LOCAL_PHONE_PATTERN, text, re.ASCII)
    return [
        Span("phone", *m.span(), False) for m in matches if _is_valid("phone", m[0])
    ]


def find_evidence_spans(text: str) -> list[Span]:
    """Return strict and pattern spans. Pattern spans come last, so they take precedence."""
    return find_strict_spans(text) + find_pattern_spans(text)


def sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)
