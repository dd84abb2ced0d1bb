"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from motorpool.llm import queries
from motorpool.llm.pii import BASE_KINDS, Scanner, find_personal_data, redact
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, records

SCANNER = Scanner()


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn_check(card_digits):
    weighted = (n * (1 + i % 2) for i, n in enumerate(reversed(card_digits)))
    return sum(n - 9 * (n > 9) for n in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn_check(digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def find_spans_by_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"@.-+ ()%_aZé😀\n:0179٣",
    *(
        "255",
        "256",
        "0001",
        "1.2",
        "x.org",
        "a@b",
        "+65 ",
        "4111",
        " 1111",
        "8123 4567",
        "  ",
    ),
    *(
        "4111111111111111",
        "10.0.0.1",
        "card ",
        "tel:",
        "::",
        "://",
        "[at]",
        "DE89",
        " St.",
    ),
]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_kinds_match_regex_reference(text):
    spans = SCANNER.find(text)
    assert [span for span in spans if span.kind in BASE_KINDS] == find_spans_by_regex(
        text
    )
    assert all(0 <= start < end <= len(text) for _, start, end in spans)


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("to jo.x [at] mail [dot] org.", "spelled_email", "jo.x [at] mail [dot] org"),
        ("<a href=mailto:jo%40example.org?cc=1>", "spelled_email", "jo%40example.org"),
        ("ftp://jo:hunter2@localhost/x", "login", "jo:hunter2"),
        ("from [2001:db8::8a2e:370:7334]:80", "ipv6", "2001:db8::8a2e:370:7334"),
        ("source:fe80::1: refused", "ipv6", "fe80::1"),
        ("mac:00:1A:2b:3c:4d:5e.", "mac", "00:1A:2b:3c:4d:5e"),
        ("lives at 221B Old Baker Street, here", "street", "221B Old Baker Street"),
        (
            "at 9 Elm Road, Apt. 4B, New Town, IL 60000-1234 now",
            "street",
            "9 Elm Road, Apt. 4B, New Town, IL 60000-1234",
        ),
        ("7 Mill Lane\nOldham ZZ1A 1ZZ.", "street", "7 Mill Lane\nOldham ZZ1A 1ZZ"),
        ("7 Mill Lane, Monday, OK 123", "street", "7 Mill Lane"),
        (
            "to P.O. Box 12, Elmton, TX 70000!",
            "post_box",
            "P.O. Box 12, Elmton, TX 70000",
        ),
        ("(иван@пример.рф)", "international_email", "иван@пример.рф"),
        ("an jo@bücher.example.", "international_email", "jo@bücher.example"),
        ("请写信给jo@example.org谢谢", "email", "jo@example.org"),
        ("é DE89 3704 0044 0532 0130 00 EUR", "iban", "DE89 3704 0044 0532 0130 00"),
        ("GB82WEST12345698765432", "iban", "GB82WEST12345698765432"),
        ("Card no. 4111 1111 1111 1111 12 29", "cued_card", "4111 1111 1111 1111"),
        ("card: 4111 1111 1111 1111", "card", "4111 1111 1111 1111"),
        ('"phone_number": "(555) 010-4477"', "cued_phone", "(555) 010-4477"),
        ("tel:5550104477", "cued_phone", "5550104477"),
        ("My Social Security number is 078-05-1120.", "ssn", "078-05-1120"),
        ("routing # 123456780", "routing", "123456780"),
        ("ACCT 0012-345678", "account", "0012-345678"),
        ("passport no: X1234567", "passport", "X1234567"),
    ],
)
def test_anchor_matches_expand_to_value_boundaries(text, kind, value):
    assert [
        (span_kind, text[start:end]) for span_kind, start, end in SCANNER.find(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "DE89 3704 0044 0532 0130 01 and CODE89370400440532013000",
        "ssn 666-05-1120, ssn 078-00-1120, routing 123456781, account 2024, hotel 5550104477",
        "std::vector, a::b, x[1::2], 12:30:45 and ab:cd:ef",
        "https://example.org/a@b, 50%20of.it, we met (at) noon",
        "the 3 wide street lamps of 12 Main Streets",
        "the hippo box 12, a PO Box number, café@noon and 3×4@5",
        generate_prose(1, 5000),
    ],
    ids=range(7),
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert SCANNER.find(text) == []


def test_accented_email_addresses_are_fully_redacted():
    text = "to josé.garcia@example.org or jo@mail.bücher.example."
    assert SCANNER.redact(text) == "to <INTERNATIONAL_EMAIL> or <EMAIL>."
    assert [
        span for span in SCANNER.find(text) if span.kind == "email"
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "+1",
        "a:",
        "a%40",
        "a://",
        "tel ",
        "é",
        "é@",
        "po box 1 ",
    ],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.monotonic()
    SCANNER.find(unit * 200_000 + ".1.1.1@")
    assert time.monotonic() - start_time < 10


def test_matches_regex_reference_on_sample_data(spark, data_dir):
    sample_dir, expected = data_dir / "sf0.01", []
    for row in read_sample_rows(sample_dir):
        spans = find_spans_by_regex(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans, 0))
    assert all(any(row[i] for row in expected) for i in range(1, 5))
    report = queries.personal_data_report(spark, sample_dir)
    assert_same_rows(report, expected)
    assert "Exchange" not in get_query_plan(report)


def test_handles_nulls_duplicates_and_empty_input(spark):
    text = "😀 jo@example.org " + generate_prose(2, 30_000) + " 10.0.0.1"
    rows = [(None, text), (7, text), (7, text), *make_edge_case_rows()]
    docs = with_conflicting_columns(corpus(spark, rows))
    results = [
        (row["doc_id"], [tuple(span.values()) for span in row["findings"]])
        for row in records(find_personal_data(docs))
    ]
    assert_same_rows(
        results, [(doc_id, find_spans_by_regex(text)) for doc_id, text, *_ in rows]
    )
    assert (
        find_personal_data(corpus(spark, [])).count()
        == redact(corpus(spark, [])).count()
        == 0
    )


def test_redaction_replaces_only_detected_spans(spark):
    texts = [
        "é jo@10.0.0.1, +65 8123 4567!",
        "ftp://jo:pw@example.org/x",
        "clean",
        "",
        None,
    ]
    docs = with_conflicting_columns(corpus(spark, texts))
    expected = ["é <EMAIL>, <PHONE>!", "ftp://<LOGIN>/x", "clean", "", None]
    assert redact(docs).columns == docs.columns
    assert_same_rows(redact(docs), list(enumerate(expected)), ["doc_id", "text"])
    assert redact(docs, ["ip"]).first()["text"] == "é jo@<IP>, +65 8123 4567!"
    with pytest.raises(ValueError):
        redact(docs, ["name"])
