"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's bounds, and ``floor``, the offset up to which the text has
already been consumed. Its result reports how far it consumed the text, which avoids rescanning the
same range.
"""

from __future__ import annotations

import re
from ipaddress import IPv6Address
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_NAME = _ALPHANUMERIC | {"_"}
_LABEL = _ALPHANUMERIC | {"-"}
_MAILBOX = _ALPHANUMERIC | set("._%+-")
_PHONE = _DIGITS | set(" ().-")
_IPV6 = frozenset(hexdigits + ":")
_URL = _ALPHANUMERIC | set("-._~:/?#[]@!$&*+,;=%")
_SECRET = _ALPHANUMERIC | set("-._~/+=!@#$%^&*?")
_QUOTES_AND_SPACE = frozenset("\"' ")

_PERSONAL_URL = re.compile(
    r"^[^/?#]+@"
    r"|[?&](e?mail|user(name|_?id)?|phone|password|(access_)?token|(api_?)?key|session)=[^&]",
    re.IGNORECASE,
)
_NUMBER_LEAD_IN = re.compile(
    r"\.? ?(number|no\b\.?|nr\b\.?|id\b)?[ :#=]{0,4}", re.IGNORECASE
)
_CARD_LAYOUT = re.compile(
    r"(?:\d{13,19}|[3-6]\d{3}([ -])\d{4}\1\d{4}\1\d{4})(?!\d)", re.ASCII
)
_GROUP_BREAK = re.compile(r"[0-9][ -][0-9]")
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[A-Za-z]?( [A-Z0-9][\w'-]*){1,4}\Z"
)
_KEY_FENCE = re.compile(r"-----(BEGIN|END) [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----")
_MAX_IBAN_LENGTH = 34
_MAX_STREET_LENGTH = 60


class ParseResult(NamedTuple):
    """The parsed range ``[start, end)`` and whether it is a valid match."""

    start: int
    end: int
    valid: bool


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, an at-sign, and two or more domain labels."""
    span_start = _run_start(text, start, _MAILBOX, floor)
    labels = _scan_dotted_segments(text, end, _LABEL) if span_start < start else []
    return (
        ParseResult(span_start, labels[-1].stop, True)
        if len(labels) > 1
        else ParseResult(start, end, False)
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    segments = _scan_dotted_segments(text, start, _DIGITS, most=4)
    octets = (text[segment].lstrip("0") for segment in segments)
    in_range = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return ParseResult(start, segments[-1].stop, len(segments) == 4 and in_range)


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, allowing single spaces or hyphens."""
    end = _digit_chain_end(text, start)
    card_digits = [int(char) for char in text[start:end] if char in _DIGITS]
    doubled = (2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    checksum = sum(card_digits[::-2]) + sum(doubled)
    return ParseResult(start, end, 12 <= len(card_digits) <= 19 and checksum % 10 == 0)


def run_on_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number, ungrouped or in four groups of four, that is adjacent to another number."""
    if match := _CARD_LAYOUT.match(text, start):
        has_adjacent_number = any(
            _GROUP_BREAK.match(text, idx) for idx in (start - 2, match.end() - 1)
        )
        if has_adjacent_number and card(match[0], 0, 1, 0).valid:
            return ParseResult(start, match.end(), True)
    return ParseResult(start, _run_end(text, end, _DIGITS), False)


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number: ``+`` and 9 to 15 digits, allowing spaces, dots, hyphens or parentheses."""
    end, digit_count = _scan_phone_digits(text, start + 1)
    return ParseResult(start, end, 9 <= digit_count <= 15)


def run_on_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number followed by another number, keeping complete groups up to 15 digits."""
    span_end, digit_count = _scan_phone_digits(text, start + 1)
    if digit_count > 15:
        cutoff = [idx for idx in range(start, span_end) if text[idx] in _DIGITS][15]
        result = phone(text[start:cutoff].rpartition(" ")[0], 0, 2, 0)
        if result.valid:
            return ParseResult(start, start + result.end, True)
    return ParseResult(start, span_end, False)


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits with no plus sign, following a phone keyword."""
    span_start = _NUMBER_LEAD_IN.match(text, end).end()
    span_end, digit_count = _scan_phone_digits(text, span_start)
    return ParseResult(
        span_start, span_end, _starts_word(text, start) and 7 <= digit_count <= 15
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address with at least three hexadecimal groups around a colon anchor."""
    span_start = _run_start(text, start, _IPV6, floor)
    span_end = _run_end(text, end, _IPV6)
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if (
        len(groups) < 3
        or not _starts_word(text, span_start)
        or text[span_end : span_end + 1].isalnum()
    ):
        return ParseResult(span_start, span_end, False)
    try:
        IPv6Address(text[span_start:span_end])
    except ValueError:
        return ParseResult(span_start, span_end, False)
    return ParseResult(span_start, span_end, True)


def personal_url(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a URL that contains userinfo or identifying query parameters."""
    after_scheme = text[end : _run_end(text, end, _URL)].rstrip(".,;:!?")
    return ParseResult(
        start, end + len(after_scheme), bool(_PERSONAL_URL.search(after_scheme))
    )


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number, up to four capitalized words, and a capitalized street suffix."""
    if text[start + 1].isupper() and not text[end : end + 1].isalnum():
        if match := _HOUSE_AND_STREET.search(
            text, max(floor, start - _MAX_STREET_LENGTH), start
        ):
            return ParseResult(match.start(), end, True)
    return ParseResult(start, end, False)


def handle(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a username of 3 to 30 characters after an at-sign that is preceded by a space."""
    span_end = _run_end(text, end, _NAME)
    is_standalone = text[start - 1 : start] == " " and text[
        span_end : span_end + 1
    ] not in ("(", "@", "/")
    return ParseResult(
        start,
        span_end,
        is_standalone and 3 <= span_end - end <= 30 and text[end].isalpha(),
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IBAN as the shortest run of space-separated groups that passes the mod-97 check.

    The anchor is either a preceding keyword or the first check digit. Without the keyword, the IBAN
    must be uppercase.
    """
    has_keyword = text[start] not in _DIGITS
    span_start = position = (
        _NUMBER_LEAD_IN.match(text, end).end() if has_keyword else max(start - 2, floor)
    )
    candidate = ""
    while (stop := _run_end(text, position, _ALPHANUMERIC)) > position:
        candidate += text[position:stop]
        if len(candidate) > _MAX_IBAN_LENGTH or not (
            candidate[:2].isalpha() and candidate[2:4].isdigit()
        ):
            break
        as_digits = "".join(
            str(int(char, 36)) for char in candidate[4:] + candidate[:4]
        )
        if len(candidate) >= 15 and int(as_digits) % 97 == 1:
            is_valid = _starts_word(text, min(start, span_start)) and (
                has_keyword or candidate.isupper()
            )
            return ParseResult(span_start, stop, is_valid)
        position = stop + (text[stop : stop + 1] == " ")
    return ParseResult(start, _run_end(text, end, _ALPHANUMERIC), False)


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an account or identity number of 6 to 20 digits, following a keyword."""
    span_start = _NUMBER_LEAD_IN.match(text, end).end()
    span_end = _digit_chain_end(text, span_start)
    digit_count = sum(char in _DIGITS for char in text[span_start:span_end])
    return ParseResult(
        span_start, span_end, _starts_word(text, start) and 6 <= digit_count <= 20
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the value assigned to a credential keyword: at least 8 characters, not all letters."""
    separator_idx = _run_end(text, end, _QUOTES_AND_SPACE)
    if text[separator_idx : separator_idx + 1] not in ("=", ":"):
        return ParseResult(start, end, False)
    span_start = _run_end(text, separator_idx + 1, _QUOTES_AND_SPACE)
    value = text[span_start : _run_end(text, span_start, _SECRET)].rstrip(".")
    return ParseResult(
        span_start, span_start + len(value), len(value) >= 8 and not value.isalpha()
    )


def access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an access key of at least 20 characters that starts with a known provider prefix."""
    span_end = _run_end(text, end, _NAME | _LABEL)
    has_non_lowercase = not (
        text[end:span_end].isalpha() and text[end:span_end].islower()
    )
    return ParseResult(
        start,
        span_end,
        _starts_word(text, start) and span_end - start >= 20 and has_non_lowercase,
    )


def private_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a PEM or ASCII-armored private key, from its BEGIN line through its END line."""
    if header := _KEY_FENCE.match(text, start):
        footer_start = text.find("-----", header.end())
        if (
            footer_start > 0
            and (footer := _KEY_FENCE.match(text, footer_start))
            and footer[1] == "END"
        ):
            return ParseResult(start, footer.end(), True)
    return ParseResult(start, end, False)


def _run_end(text: str, position: int, allowed: frozenset[str]) -> int:
    while text[position : position + 1] in allowed:
        position += 1
    return position


def _run_start(text: str, position: int, allowed: frozenset[str], floor: int) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _starts_word(text: str, position: int) -> bool:
    return not text[position - 1 : position].isalnum()


def _scan_dotted_segments(
    text: str, position: int, allowed: frozenset[str], most: int = -1
) -> list[slice]:
    """Return slices for consecutive runs of allowed characters separated by single dots."""
    segments = []
    while (
        len(segments) != most and (stop := _run_end(text, position, allowed)) > position
    ):
        segments.append(slice(position, stop))
        position = stop + (text[stop : stop + 1] == ".")
    return segments


def _digit_chain_end(text: str, position: int) -> int:
    end = position
    while (stop := _run_end(text, position, _DIGITS)) > position:
        end = stop
        position = stop + (text[stop : stop + 1] in (" ", "-"))
    return end


def _scan_phone_digits(text: str, position: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[position : _run_end(text, position, _PHONE)].rstrip(" ().-")
    return position + len(number), sum(char in _DIGITS for char in number)
