"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, URL schemes, context keywords and
numeric prefixes. Parsers run only at those positions to find each value's boundaries and validate
it. Runtime is linear in text length regardless of the number of PII kinds, with no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.llm.batches import flat_map_rows, limit_batch_size
from motorpool.llm.pii_parsers import RULES
from motorpool.llm.text import text_as_utf8

# Kinds detectable by format alone. The others need a keyword, a URL scheme or a country code.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = tuple(RULES)

# Anchors are matched against normalised text: letters are lowercased and every digit becomes 0.
_NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    string.ascii_lowercase.encode() + b"0" * 10,
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame, kinds: Collection[str] = KINDS) -> DataFrame:
    """Return ``doc_id`` and its PII ``findings`` for each input row, including duplicates.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are
    sorted by start, then by ``KINDS`` order, and overlap only if their kinds differ. Texts are
    never truncated. Null or empty texts have no findings, null ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    scanner = Scanner(kinds)

    def scan(doc_id: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, scanner.find(text.decode(errors="replace"))

    schema = "doc_id bigint, findings array<struct<kind: string, start: int, end: int>>"
    return flat_map_rows(docs.select("doc_id", text_as_utf8()), scan, schema)


def redact(docs: DataFrame, kinds: Collection[str] = KINDS) -> DataFrame:
    """Replace each finding with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping findings are merged under the first one's tag. Null texts stay null.
    """
    limit_batch_size(docs.sparkSession)
    scanner = Scanner(kinds)

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(map(scanner.redact, decoded), pa.string())

    return docs.withColumn(
        "text", F.when(F.isnotnull("text"), redact_batch(text_as_utf8()))
    )


class Scanner:
    """PII scanner backed by an Aho-Corasick automaton over the selected kinds' anchors."""

    def __init__(self, kinds: Collection[str] = KINDS) -> None:
        if not kinds or not set(kinds) <= set(KINDS):
            raise ValueError(f"choose some of {KINDS}, not {kinds}")
        kinds_by_anchor = defaultdict(list)
        for kind in kinds:
            for anchor in RULES[kind].anchors:
                kinds_by_anchor[anchor].append(kind)
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_kinds in kinds_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), anchor_kinds))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[Finding]:
        """Find PII from left to right. A rejected span is not rescanned for the same kind."""
        normalised = (
            text.encode("ascii", "replace").translate(_NORMALISATION_TABLE).decode()
        )
        cursors, findings = dict.fromkeys(KINDS, 0), []
        for last_index, (length, kinds) in self._automaton.iter(normalised):
            start = last_index + 1 - length
            for kind in kinds:
                if start < cursors[kind]:
                    continue
                if span := RULES[kind].expand(
                    text, cursors[kind], start, last_index + 1
                ):
                    cursors[kind] = span[1]
                    if RULES[kind].is_valid(text[span[0] : span[1]]):
                        findings.append(Finding(kind, *span))
        base_spans = {finding[1:] for finding in findings if finding.kind in BASE_KINDS}
        deduplicated = (
            f for f in findings if f.kind in BASE_KINDS or f[1:] not in base_spans
        )
        return sorted(
            deduplicated, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def redact(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
