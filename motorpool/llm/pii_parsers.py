"""Anchors, span expanders and validators for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from itertools import cycle, product
from typing import NamedTuple

Span = tuple[int, int]

# Arguments: the text, the first unconsumed offset, and the anchor's start and end offsets.
Expander = Callable[[str, int, int, int], Span | None]


class Rule(NamedTuple):
    """Detection rule for one PII kind. Anchors are lowercase, with 0 matching any digit."""

    anchors: Sequence[str]
    expand: Expander
    is_valid: Callable[[str], bool] = bool


# IBAN length by country code.
_IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in """
        AD24 AE23 AT20 BE16 BG22 BR29 CH21 CY28 CZ24 DE22 DK18 EE20 ES24 FI18 FR27 GB22 GR27 HR21
        HU28 IE22 IL23 IS26 IT27 LI21 LT20 LU20 LV21 MC27 MT31 NL18 NO15 PL28 PT25 RO24 SA24 SE24
        SI19 SK24 TR26 UA29
    """.split()}
_STREET_TYPES = "Street Avenue Road Lane Drive Boulevard St. Ave Rd Blvd".split()

# Code point ranges for accented Latin, Greek and Cyrillic letters, and combining accents. Scripts
# written without spaces are excluded because address boundaries cannot be detected in them.
_NON_ASCII_LETTER_RANGES = [
    (0x00C0, 0x00D6),
    (0x00D8, 0x00F6),
    (0x00F8, 0x024F),
    (0x0300, 0x036F),
    (0x0388, 0x04FF),
    (0x1E00, 0x1EFF),
]
_NON_ASCII_LETTERS = "".join(
    chr(n) for first, last in _NON_ASCII_LETTER_RANGES for n in range(first, last + 1)
)

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_INTERNATIONAL_LOCAL_PART_CHARS = _LOCAL_PART_CHARS.union(_NON_ASCII_LETTERS)
_HEX_GROUP_CHARS = frozenset(string.hexdigits + ":")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOMAIN_LABEL = f"[A-Za-z0-9{_NON_ASCII_LETTERS}-]++"
_INTERNATIONAL_DOMAIN = re.compile(rf"{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++")
_OBFUSCATED_DOMAIN = re.compile(
    r"(?ai) ?(?:[a-z0-9-]++(?:\.| ?[\[({]dot[\])}] ?))+[a-z]{2,}+\b"
)
_THREE_OCTETS = re.compile(r"(?:\.[0-9]++){3}")
_DIGITS_SUFFIX = re.compile(r"(?:[ -]?[0-9])*+")
_PHONE_SUFFIX = re.compile(r"[ ().0-9-]+[0-9]")
_HEX_GROUPS_SUFFIX = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_USER_INFO = re.compile(r"(?a)[\w.~%!$&'()*+,;=:-]++(?=@[\w\[])")
_STREET_NUMBER_AND_NAME = re.compile(
    r"(?<!\S)[1-9][0-9]{0,4}[A-Za-z]?(?: [A-Z][a-z]+| [0-9]+(?:st|nd|rd|th)){1,3}\Z"
)
_MAX_STREET_LENGTH = 80
_BOX_NUMBER = re.compile(r" #?[0-9]{1,6}\b")
# Optional suffixes after a street or PO box: a unit number, and a town with a US or UK postcode.
_ADDRESS_UNIT = (
    r",? (?:(?:Apt|Apartment|Flat|Suite|Ste|Unit)\.? #?|#)[0-9]{1,5}[A-Z]?\b"
)
_TOWN = r"(?:,? |,?\r?\n)[A-Z][a-z]++(?:[ -][A-Z][a-z]++){0,2}"
_POSTCODE = (
    r"(?:[A-Z]{2} [0-9]{5}(?:-[0-9]{4})?|[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2})\b"
)
_ADDRESS_SUFFIX = re.compile(f"(?:{_ADDRESS_UNIT})?(?:{_TOWN},? {_POSTCODE})?")
# Separator between a keyword and its value, as in "account no.: " or '"phone": "'.
_KEYWORD_SEPARATOR = r"""(?i:[ \t_]*+(?:number|num|no|is|[.:#="']))*+[ \t]*+"""


def _find_run_start(
    text: str, floor: int, end: int, allowed: frozenset[str] | str
) -> int:
    while end > floor and text[end - 1] in allowed:
        end -= 1
    return end


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def _make_email_expander(local_chars: frozenset[str], domain: re.Pattern) -> Expander:
    """Build an expander that matches ``local_chars`` before an at-sign and ``domain`` after it."""

    def expand(text: str, floor: int, start: int, end: int) -> Span | None:
        local_start = _find_run_start(text, floor, start, local_chars)
        match = domain.match(text, end)
        return (local_start, match.end()) if match and local_start < start else None

    return expand


def _expand_obfuscated_email(
    text: str, floor: int, start: int, end: int
) -> Span | None:
    """Match an email whose at-sign is spelled out, or percent-encoded as in a ``mailto:`` link."""
    if text[start] == "%" and text[start:end] != "%40":
        return None
    start -= text[start - 1 : start] == " "
    local_start = _find_run_start(text, floor, start, _LOCAL_PART_CHARS - {"%"})
    domain = _OBFUSCATED_DOMAIN.match(text, end)
    return (local_start, domain.end()) if domain and local_start < start else None


def _expand_ipv4(text: str, floor: int, start: int, end: int) -> Span | None:
    match = _THREE_OCTETS.match(text, start + 1)
    return match and (_find_run_start(text, floor, start, string.digits), match.end())


def _expand_hex_groups(text: str, floor: int, start: int, end: int) -> Span:
    """Match colon-separated hex groups, excluding any that are part of a word, as in ``mac:``."""
    start = _find_run_start(text, floor, start, _HEX_GROUP_CHARS)
    end = _HEX_GROUPS_SUFFIX.match(text, end).end()
    if text[start - 1 : start].isalnum():
        start = text.index(":", start) + 1
    if text[end : end + 1].isalnum() or text[end - 1] == ":" != text[end - 2]:
        end = text.rindex(":", 0, end)
    return start, end


def _expand_url_credentials(text: str, floor: int, start: int, end: int) -> Span | None:
    user_info = text[start - 1 : start].isalnum() and _USER_INFO.match(text, end)
    return user_info.span() if user_info else None


def _expand_iban(text: str, floor: int, start: int, end: int) -> Span | None:
    length = _IBAN_LENGTHS.get(text[start : start + 2])
    match = length and re.compile(f"(?: ?[A-Z0-9]){{{length - 4}}}").match(text, end)
    return (
        (start, match.end())
        if match and _has_word_boundaries(text, start, match.end())
        else None
    )


def _expand_street_address(text: str, floor: int, start: int, end: int) -> Span | None:
    if text[start + 1 : end] not in _STREET_TYPES or text[end : end + 1].isalnum():
        return None
    match = _STREET_NUMBER_AND_NAME.search(
        text, max(floor, start - _MAX_STREET_LENGTH), start
    )
    return match and (match.start(), _ADDRESS_SUFFIX.match(text, end).end())


def _expand_po_box(text: str, floor: int, start: int, end: int) -> Span | None:
    number = _has_word_boundaries(text, start, end) and _BOX_NUMBER.match(text, end)
    return (start, _ADDRESS_SUFFIX.match(text, number.end()).end()) if number else None


def _make_prefix_expander(suffix_pattern: re.Pattern) -> Expander:
    """Build an expander for an anchor that is a prefix of the value."""

    def expand(text: str, floor: int, start: int, end: int) -> Span | None:
        match = suffix_pattern.match(text, end)
        return match and (start, match.end())

    return expand


def _make_keyword_expander(value: str) -> Expander:
    """Build an expander that matches the ``value`` regex after a keyword anchor."""
    pattern = re.compile(rf"{_KEYWORD_SEPARATOR}({value})(?![\w-])", re.ASCII)

    def expand(text: str, floor: int, start: int, end: int) -> Span | None:
        match = _has_word_boundaries(text, start, end) and pattern.match(text, end)
        return match.span(1) if match else None

    return expand


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_international(value: str) -> bool:
    return not value.isascii()


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _passes_luhn_check(value: str) -> bool:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ipv6(value: str) -> bool:
    """Check for a non-reserved IPv6 address, which excludes slices and names such as ``a::b``."""
    try:
        return not ipaddress.IPv6Address(value).is_reserved and not value.endswith(":")
    except ValueError:
        return False


def _is_mac(value: str) -> bool:
    return [len(group) for group in value.split(":")] == [2] * 6 and "." not in value


def _is_iban(value: str) -> bool:
    rotated = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = "".join(map(str, _extract_digits(value)))
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return area != 666 and area < 900 and min(area, group, serial) > 0


def _is_routing_number(value: str) -> bool:
    total = sum(
        digit * weight
        for digit, weight in zip(_extract_digits(value), cycle((3, 7, 1)))
    )
    return total > 0 and total % 10 == 0


# All separator combinations for the first six digits of a card number. Within a run of digits, the
# first anchor to match begins at the start of the run.
_CARD_ANCHORS = [
    "0" + "0".join(seps) + "0" for seps in product(("", " ", "-"), repeat=5)
]
_HEX_COLON_ANCHORS = [
    f"{left}:{right}" for left, right in product("0abcdef", "0abcdef:")
]
_CARD_FORMATS = r"\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{4,5}"

RULES = {
    "email": Rule(["@"], _make_email_expander(_LOCAL_PART_CHARS, _DOMAIN)),
    "ip": Rule(["0.0"], _expand_ipv4, _has_valid_octets),
    "card": Rule(
        _CARD_ANCHORS, _make_prefix_expander(_DIGITS_SUFFIX), _passes_luhn_check
    ),
    "phone": Rule(
        ["+0"],
        _make_prefix_expander(_PHONE_SUFFIX),
        _make_digit_count_validator(10, 15),
    ),
    "international_email": Rule(
        ["@"],
        _make_email_expander(_INTERNATIONAL_LOCAL_PART_CHARS, _INTERNATIONAL_DOMAIN),
        _is_international,
    ),
    "spelled_email": Rule(["[at]", "(at)", "{at}", "%00"], _expand_obfuscated_email),
    "login": Rule(["://"], _expand_url_credentials),
    "ipv6": Rule(_HEX_COLON_ANCHORS, _expand_hex_groups, _is_ipv6),
    "mac": Rule(_HEX_COLON_ANCHORS, _expand_hex_groups, _is_mac),
    "street": Rule(
        [f" {name.lower()}" for name in _STREET_TYPES], _expand_street_address
    ),
    "post_box": Rule(["po box", "p.o. box", "post office box"], _expand_po_box),
    "iban": Rule(
        [f"{country.lower()}00" for country in _IBAN_LENGTHS], _expand_iban, _is_iban
    ),
    "cued_card": Rule(
        ["card", "visa", "mastercard", "amex"],
        _make_keyword_expander(_CARD_FORMATS),
        _passes_luhn_check,
    ),
    "cued_phone": Rule(
        ["tel", "sms", "fax", "phone", "telephone", "mobile"],
        _make_keyword_expander(r"(?:\(\d++\) ?)?\d++(?:[ .-]\d++)*+"),
        _make_digit_count_validator(7, 15),
    ),
    "ssn": Rule(
        ["ssn", "social security"],
        _make_keyword_expander(r"\d{3}[ -]?\d\d[ -]?\d{4}"),
        _is_ssn,
    ),
    "routing": Rule(
        ["aba", "routing"], _make_keyword_expander(r"\d{9}"), _is_routing_number
    ),
    "account": Rule(
        ["acct", "account"],
        _make_keyword_expander(r"\d++(?:-\d++)*+"),
        _make_digit_count_validator(8, 17),
    ),
    "passport": Rule(
        ["passport"],
        _make_keyword_expander(r"[A-Z0-9]{8,9}"),
        _make_digit_count_validator(6, 9),
    ),
}
