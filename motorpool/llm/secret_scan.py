"""Detect credentials in text.

Matches of three simple patterns are always reported. Other strings that look encoded are treated as
candidates: they are decoded and reported only if they parse as a private key or a signed token.
"""

from __future__ import annotations

import binascii
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from motorpool.llm.batches import flat_map_rows
from motorpool.llm.key_formats import is_signed_jwt, detect_private_key_kind
from motorpool.llm.text import text_as_utf8

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# Candidate patterns. Lookbehinds ensure each run is tried only once, keeping the search linear.
_JWT = re.compile(r"(e(?<![\w-]e)[wy][\w-]{8,}+)\.([\w-]*+)\.([\w-]{40,})", re.ASCII)
_ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]++)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
_ENCODED_RUN = re.compile(r"(?<![\w+/-])[\w+/-]{48,}+=?=?", re.ASCII)
_CONTINUATION_LINE = re.compile(
    r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+([\w+/-]++=?=?)", re.ASCII
)
_FORMATTING_CHARS = re.compile(r"""\\[rn]|["']\s*+\+|[\s"',\\>#*=]""")
_HEX_DIGITS = re.compile(r"(?:0x)?((?:[0-9a-fA-F]{2})++)")
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")

# Metadata in an ASCII-armoured block: PEM and OpenPGP header lines, and the checksum.
_ARMOUR_METADATA = re.compile(
    r"(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\r\n\\]*+|=[A-Za-z0-9+/]{4}"
)
_DEK_INFO_IV = re.compile(r"DEK-Info: [A-Z0-9-]++,([0-9A-Fa-f]{32}|[0-9A-Fa-f]{16})")


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its detected ``secrets`` for each input row, including duplicates.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Secrets are
    sorted by start, with ``PATTERN_KINDS`` first on ties, and different kinds may overlap. Null or
    empty texts have no secrets, null ids are preserved, and other columns are ignored. Texts are
    never truncated. ASN.1 nested more than 16 levels deep is not treated as a key.
    """

    def scan(doc_id: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, find_secrets(text.decode(errors="replace"))

    schema = "doc_id bigint, secrets array<struct<kind: string, start: int, end: int>>"
    return flat_map_rows(docs.select("doc_id", text_as_utf8()), scan, schema)


def find_secrets(text: str) -> list[Secret]:
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_VALUE_LENGTH
    )
    by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY.finditer(text), _HEX_RUN.finditer(text)),
    )
    pattern_secrets = [
        Secret(kind, *match.span()) for kind, matches in by_kind for match in matches
    ]
    return sorted(
        [*pattern_secrets, *_find_validated_secrets(text)],
        key=lambda secret: secret.start,
    )


def _find_validated_secrets(text: str) -> Iterator[Secret]:
    for token in _JWT.finditer(text):
        header, payload, signature = map(_decode_base64, token.groups())
        if (payload or not token[2]) and is_signed_jwt(header, signature):
            yield Secret("signed_token", *token.span())

    cursor = 0
    for block in _ARMOUR.finditer(text):
        if kind := _detect_armoured_key(*block.groups()):
            yield from _find_unarmoured_keys(text, cursor, block.start())
            yield Secret(kind, *block.span())
            cursor = block.end()
    yield from _find_unarmoured_keys(text, cursor, len(text))


def _detect_armoured_key(label: str, body: str) -> str | None:
    """Return the kind of private key in an ASCII-armoured block, if any.

    An encrypted body cannot be parsed, so it is only checked to be a whole number of cipher blocks.
    The block size is taken from the IV in the header.
    """
    encoded = _ARMOUR_METADATA.sub("", body)
    if label.endswith("PRIVATE KEY") and (iv_match := _DEK_INFO_IV.search(body)):
        n_blocks, remainder = divmod(
            len(_decode_base64(_FORMATTING_CHARS.sub("", encoded))),
            len(iv_match[1]) // 2,
        )
        return "encrypted_private_key" if n_blocks and not remainder else None
    return detect_private_key_kind(_decode_hex_or_base64(encoded))


def _find_unarmoured_keys(text: str, cursor: int, stop: int) -> Iterator[Secret]:
    """Find keys without ASCII armour, on one line or wrapped at the width of their first line."""
    wrapped_end = cursor
    while run := _ENCODED_RUN.search(text, cursor, stop):
        start, cursor = run.span()
        ends = [cursor]
        if start >= wrapped_end:
            wrapped_end, next_line_end = _find_wrapped_ends(run)
            ends += [wrapped_end, next_line_end]
        if detected := _detect_encoded_key(
            {end: _decode_hex_or_base64(text[start:end]) for end in sorted(set(ends))}
        ):
            kind, cursor = detected
            yield Secret(kind, start, cursor)


def _detect_encoded_key(decoded_by_end: dict[int, bytes]) -> tuple[str, int] | None:
    """Return a key's kind and end offset, given the decoded bytes for each candidate end offset.

    If none parses as a key, the longest ASCII candidate is searched recursively. No depth limit is
    needed, since each decoding shrinks the text to at most three quarters of its length.
    """
    for end, data in decoded_by_end.items():
        if kind := detect_private_key_kind(data):
            return kind, end
    end = max(
        (end for end, data in decoded_by_end.items() if data and data.isascii()),
        default=None,
    )
    nested_secret = end and next(
        _find_validated_secrets(decoded_by_end[end].decode()), None
    )
    return (nested_secret.kind, end) if nested_secret else None


def _find_wrapped_ends(run: re.Match) -> tuple[int, int]:
    """Return the end offsets of the last line as wide as ``run`` and of the line after it.

    Both are candidates, since the trailing line may be an unrelated word.
    """
    end = run.end()
    while line := _CONTINUATION_LINE.match(run.string, end, run.endpos):
        if len(line[1]) != len(run[0]):
            return end, line.end()
        end = line.end()
    return end, end


def _decode_hex_or_base64(candidate: str) -> bytes:
    candidate = _FORMATTING_CHARS.sub("", candidate)
    hex_match = _HEX_DIGITS.fullmatch(candidate)
    return bytes.fromhex(hex_match[1]) if hex_match else _decode_base64(candidate)


def _decode_base64(unpadded: str) -> bytes:
    """Decode standard or URL-safe base64, returning empty bytes for invalid input."""
    padded = unpadded.translate(_URL_SAFE_TO_STANDARD) + "=" * (-len(unpadded) % 4)
    try:
        return binascii.a2b_base64(padded, strict_mode=True)
    except ValueError:
        return b""
