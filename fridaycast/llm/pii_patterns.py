"""Detect fixed-format PII with regular expressions and validate each match."""

import regex

DIGIT = regex.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(DIGIT.findall(match))
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(DIGIT.findall(match)) <= 15


# Maps each kind to (prefilter, pattern, validator). The lookbehinds do not change what matches. They prevent the
# search from restarting at every character of a long run, which would take quadratic time.
PATTERNS = {
    "email": (
        regex.compile("@"),
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (DIGIT, regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (DIGIT, regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), _is_card),
    "phone": (DIGIT, regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each kind's leftmost non-overlapping matches that pass validation.

    An invalid match is discarded without retrying its substrings. Spans of different kinds may overlap.
    """
    matched_prefilters = {
        prefilter
        for prefilter in {prefilter for prefilter, _, _ in PATTERNS.values()}
        if prefilter.search(text)
    }
    return [
        (kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in PATTERNS.items()
        if prefilter in matched_prefilters
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
