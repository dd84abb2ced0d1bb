"""Secret scanner tests. All keys, tokens and passwords are synthetic, built from random bytes."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from motorpool.llm import queries
from motorpool.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.corpora import (
    index_by_id,
    corpus,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records


def noise(n_bytes):
    return random.Random(n_bytes).randbytes(n_bytes)


def encode_der(tag, *parts):
    value = b"".join(parts)
    length = (
        bytes([len(value)]) if len(value) < 128 else b"\x82" + len(value).to_bytes(2)
    )
    return bytes([tag]) + length + value


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


RSA = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, noise(n)) for n in (129, 3, 128, 65, 65, 64, 64, 64)),
)
ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
CIPHER = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
CONTENT = encode_der(
    0x30,
    encode_der(6, bytes.fromhex("2a864886f70d010701")),
    encode_der(0xA0, encode_der(4, noise(200))),
)
PGP_KEY = b"\4" + noise(4) + b"\1" + noise(294)
KEYS = {
    "rsa_private_key": RSA,
    "dsa_private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, noise(n)) for n in (65, 21, 64, 64, 20)),
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, noise(32)),
        encode_der(0xA0, encode_der(6, noise(8))),
    ),
    "pkcs8_private_key": encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)
    ),
    "encrypted_private_key": encode_der(0x30, CIPHER, encode_der(4, noise(160))),
    "pkcs12_key_store": encode_der(
        0x30, encode_der(2, b"\3"), CONTENT, encode_der(0x30, encode_der(4, noise(8)))
    ),
    "pgp_private_key": b"\x95" + (300).to_bytes(2) + PGP_KEY + b"\xb4\6nobody",
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(noise(51), noise(136)),
}


def b64(data):
    return base64.b64encode(data).decode()


def wrapped(data):
    return "\n".join(textwrap.wrap(b64(data), 64))


def armoured(data):
    return f"-----BEGIN PRIVATE KEY-----\n{wrapped(data)}\n-----END PRIVATE KEY-----"


def token(header, signature_length):
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', noise(signature_length))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


ENCODINGS = {
    "base64": b64,
    "url_safe": lambda data: base64.urlsafe_b64encode(data).decode().rstrip("="),
    "hex": bytes.hex,
    "upper_hex": lambda data: data.hex().upper(),
    "wrapped": wrapped,
    "armoured": armoured,
    "in_json": lambda data: json.dumps(armoured(data))[1:-1],
    "encoded_file": lambda data: b64(armoured(data).encode()),
}


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("after", [" more", "\nmore words", ""])
def test_keys_are_confirmed_in_every_encoding(encoding, after):
    for kind, key in KEYS.items():
        encoded = ENCODINGS[encoding](key)
        assert find_confirmed_secrets(f"é😀 k={encoded}{after}") == [(kind, encoded)]


def test_decodes_deeply_nested_encodings():
    for kind, data in [next(iter(KEYS.items())), (None, b"no key " * 30)]:
        for _ in range(20):
            data = wrapped(data).encode()
        assert find_confirmed_secrets(data.decode()) == (
            [(kind, data.decode())] if kind else []
        )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_public_keys_and_malformed_data_are_not_confirmed(encoding):
    public_key = encode_der(0x30, ALGORITHM, encode_der(3, noise(140)))
    wrong_inner_length = RSA[:9] + b"\x01" + RSA[10:]
    deeply_nested = b""
    for _ in range(3000):
        deeply_nested = encode_der(0x30, deeply_nested)
    truncated_keys = [key[:-3] for key in KEYS.values()]
    random_bytes = [noise(300), b"\x30" + noise(90)]
    for data in (
        *random_bytes,
        public_key,
        wrong_inner_length,
        deeply_nested,
        *truncated_keys,
    ):
        assert find_confirmed_secrets(f"see {ENCODINGS[encoding](data)} here") == []


@pytest.mark.parametrize("length", [b"\xc0\x6c", b"\xff" + (300).to_bytes(4)])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\\n"])
def test_parses_pgp_armour_with_headers_and_checksum(length, line_end):
    def make_pgp_block(packet_tag):
        data = wrapped(packet_tag + length + PGP_KEY + b"\xcd\6nobody")
        body = f"\nVersion: made-up 1.0\nComment: for a test\n\n{data}\n=AbCd\n"
        label = "PGP PRIVATE KEY BLOCK"
        return f"-----BEGIN {label}-----{body}-----END {label}-----".replace(
            "\n", line_end
        )

    private_block = make_pgp_block(b"\xc5")
    public_block = make_pgp_block(b"\xc6")
    assert find_confirmed_secrets(f"{public_block} {private_block}") == [
        ("pgp_private_key", private_block)
    ]


def test_encrypted_pem_key_requires_complete_cipher_blocks():
    def make_pem(n_bytes, label="RSA PRIVATE KEY"):
        headers = (
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{noise(16).hex().upper()}"
        )
        body = f"\n{headers}\n\n{wrapped(noise(n_bytes))}\n"
        return f"-----BEGIN {label}-----{body}-----END {label}-----"

    assert find_confirmed_secrets(make_pem(608)) == [
        ("encrypted_private_key", make_pem(608))
    ]
    assert (
        find_confirmed_secrets(make_pem(605) + make_pem(0) + make_pem(608, "MESSAGE"))
        == []
    )


def test_reports_each_key_in_newline_separated_list():
    ec_key = b64(KEYS["ec_private_key"])
    lines = [ec_key, ec_key, ec_key, b64(noise(51)), ec_key, b64(RSA)]
    assert [
        encoded for _, encoded in find_confirmed_secrets("\n".join(lines))
    ] == lines[:3] + lines[4:]


def test_jwt_signature_length_must_match_header_algorithm():
    for algorithm, length in (("HS256", 32), ("ES256", 64), ("RS256", 256)):
        signed_token = token({"alg": algorithm, "typ": "JWT"}, length)
        assert find_confirmed_secrets(f"Bearer {signed_token}.") == [
            ("signed_token", signed_token)
        ]
    for header, length in (
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
    ):
        assert find_confirmed_secrets(token(header, length)) == []


def find_reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    for kind, pattern, min_length in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), kind, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)
    ]


def test_report_includes_all_pattern_match_spans(spark, tmp_path):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc",
        "AKIA",
        "😀",
        " ",
    ]
    parts += ["0123456789ab", "ABCDEFGH"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(parts, k=80))) for n in range(300)
    ] + make_edge_case_rows()
    rows.append((500, f"secret = {RSA.hex()}"))
    report = index_by_id(queries.secret_report(spark, write_corpus(tmp_path, rows)))
    for doc_id, text, *_ in rows:
        spans, actual = find_reference_spans(text or ""), report[doc_id]
        assert (
            actual["base_sha256"]
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert actual["spans"].startswith(",".join(spans))
        assert actual["n_confirmed"] == (doc_id == 500)
        for kind in PATTERN_KINDS:
            assert actual[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_scans_long_inputs_in_linear_time():
    line = "A" * 64 + "\n"
    for text in (
        "ey" * 500_000,
        line * 20_000,
        "-----BEGIN A-----" * 50_000,
        generate_prose(1, 50_000),
    ):
        assert find_confirmed_secrets(text) == []
    assert find_confirmed_secrets(("-----BEGIN A-----" + "a-" * 500) * 1000) == []


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(None, "token=abcdef"), (1, None), (1, None)])
    )
    assert sorted(len(row["secrets"]) for row in records(scan_secrets(docs))) == [
        0,
        0,
        1,
    ]
    assert scan_secrets(corpus(spark, [])).count() == 0
