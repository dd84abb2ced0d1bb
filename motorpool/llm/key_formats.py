"""Distinguish key material from other high-entropy bytes by parsing known key formats.

All length fields must match exactly, so hashes, images and truncated keys are not false positives.
Public keys and certificates also parse, but are not secrets and are not reported.
"""

from __future__ import annotations

import json

# Distinguished Encoding Rules (DER) tags, from ITU-T X.690.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 16

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_KEY_CIPHER_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# OID prefix of the PKCS #7 content types, which wrap the contents of a key store.
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")

# Possible first bytes of an OpenPGP secret key packet (RFC 9580).
_PGP_SECRET_KEY_PREFIXES = (b"\x94", b"\x95", b"\x96", b"\xc5")
# OpenPGP algorithm IDs for RSA, ElGamal, DSA and elliptic curve keys.
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

Element = tuple[int, "bytes | list[Element]"]


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise ``None``."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key(data[len(_OPENSSH_MAGIC) :])
        if data.startswith(_PGP_SECRET_KEY_PREFIXES):
            return _detect_pgp_key(data)
        return _detect_der_key(data) if data[:1] == bytes([_SEQUENCE]) else None
    except ValueError:
        return None


def is_signed_jwt(header: bytes, signature: bytes) -> bool:
    """Return whether the signature length matches the algorithm declared in the JWT header."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    # Algorithms and signature lengths from RFC 7518 and RFC 8037.
    match fields, len(signature):
        case ({"alg": "HS256"}, 32) | ({"alg": "HS384"}, 48) | ({"alg": "HS512"}, 64):
            return True
        case (
            ({"alg": "ES256" | "ES256K"}, 64)
            | ({"alg": "ES384"}, 96)
            | ({"alg": "ES512"}, 132)
        ):
            return True
        case {"alg": "EdDSA"}, 64 | 114:
            return True
        case {"alg": "RS256" | "RS384" | "RS512" | "PS256" | "PS384" | "PS512"}, length:
            return length >= 128 and length % 64 == 0
    return False


def _detect_der_key(data: bytes) -> str | None:
    [(_, fields)] = _parse_der_elements(data, 0)
    tags = [tag for tag, _ in fields]
    version = fields[0][1] if tags[:1] == [_INTEGER] else None
    if version in (b"\0", b"\1"):
        if tags[:9] == [_INTEGER] * 9:
            return "rsa_private_key"
        if tags == [_INTEGER] * 6:
            return "dsa_private_key"
        if version == b"\1" and tags[1:2] == [_OCTETS] and len(fields[1][1]) >= 20:
            return "ec_private_key"
        if tags[1:3] == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[1]):
            return (
                "pkcs8_private_key"
                if len(_parse_der_elements(fields[2][1], 1)) == 1
                else None
            )
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(fields[0]).startswith(
        _KEY_CIPHER_OID_PREFIXES
    ):
        return "encrypted_private_key"
    if version == b"\3" and tags[1:] in ([_SEQUENCE], [_SEQUENCE] * 2):
        return (
            "pkcs12_key_store"
            if _get_algorithm_oid(fields[1]).startswith(_PKCS7_OID_PREFIX)
            else None
        )
    return None


def _get_algorithm_oid(sequence: Element) -> bytes:
    _, children = sequence
    return children[0][1] if children and children[0][0] == _OBJECT_ID else b""


def _parse_der_elements(data: bytes, depth: int) -> list[Element]:
    """Recursively parse tag-length-value elements, which must span ``data`` exactly."""
    if depth > _MAX_DER_DEPTH:
        raise ValueError("nested deeper than any key")
    elements, offset = [], 0
    while offset < len(data):
        tag, length = _read_bytes(data, offset, 2)
        offset += 2
        if length & 0x80:
            n_length_bytes = length & 0x7F
            length = int.from_bytes(_read_bytes(data, offset, n_length_bytes))
            offset += n_length_bytes
        value = _read_bytes(data, offset, length)
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(value, depth + 1)
                    if tag & _DER_CONSTRUCTED_BIT
                    else value
                ),
            )
        )
        offset += length
    return elements


def _detect_openssh_key(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private keys."""

    def read_uint32(offset: int) -> int:
        return int.from_bytes(_read_bytes(data, offset, 4))

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + read_uint32(offset)
        return offset

    count_offset = skip_strings(0, 3)
    n_keys = read_uint32(count_offset)
    is_complete = n_keys and skip_strings(count_offset + 4, n_keys + 1) == len(data)
    return "openssh_private_key" if is_complete else None


def _detect_pgp_key(data: bytes) -> str | None:
    """Match a key packet (version, timestamp, algorithm) and any trailing user IDs or signatures."""
    key_packet, offset = _parse_pgp_packet(data, 0)
    while offset < len(data):
        _, offset = _parse_pgp_packet(data, offset)
    version, *_, algorithm = _read_bytes(key_packet, 0, 6)
    return (
        "pgp_private_key"
        if version in (4, 5, 6) and algorithm in _PGP_ALGORITHMS
        else None
    )


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[bytes, int]:
    """Return a packet's body and end offset, supporting both legacy and current length formats."""
    header_byte, length_byte = _read_bytes(data, offset, 2)
    if not header_byte & 0x80:
        raise ValueError("no packet begins here")
    if not header_byte & 0x40:
        n_length_bytes = 1 << (header_byte & 3)
        length = int.from_bytes(_read_bytes(data, offset + 1, n_length_bytes))
    elif length_byte < 192:
        n_length_bytes, length = 1, length_byte
    elif length_byte < 224:
        n_length_bytes = 2
        length = int.from_bytes(_read_bytes(data, offset + 1, 2)) - (192 << 8) + 192
    elif length_byte == 255:
        n_length_bytes = 5
        length = int.from_bytes(_read_bytes(data, offset + 2, 4))
    else:
        raise ValueError("the packets of a key are never sent in parts")
    start = offset + 1 + n_length_bytes
    return _read_bytes(data, start, length), start + length


def _read_bytes(data: bytes, offset: int, length: int) -> bytes:
    if offset + length > len(data):
        raise ValueError("a length points beyond the data")
    return data[offset : offset + length]
