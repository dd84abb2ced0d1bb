"""Parse SQL scripts of INSERT and CALL statements into typed requests.

Only literals are supported: numbers, NULL, quoted strings, ``DATE('...')``, ``DATE '...'`` and
``ARRAY[...]``, each with an optional ``::type`` cast. Keywords and identifiers are
case-insensitive, and underscores in table and procedure names are optional. Comments and client
meta-commands (lines starting with a backslash) are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.operators.ranking import with_position
from motorpool.schema import MONEY_TYPE, REQUEST_COLUMNS, REQUEST_KINDS, TABLES
from motorpool.scratch import materialize
from motorpool.sources.records import QuoteStateMachine, read_records

PROCEDURES = ("add_employees", "add_car", "return_car")
VALUE_COLUMNS = """
    bid eid zip plate email ccnum brand model sdate days bdate fromdate todate cost dob address
    phone fsname lsname lname laddr ename ephone pdvl capacity deposit daily color pyear
    eids enames ephones zips pdvls plates colors pyears
""".split()

# Lexer states. A semicolon ends a statement only in _CODE. Block comments have one state per depth.
_CODE, _TEXT, _NAME, _BODY, _LINE_COMMENT, _BLOCK_COMMENT = range(6)
_MAX_COMMENT_DEPTH = 3
_N_STATES = _BLOCK_COMMENT + _MAX_COMMENT_DEPTH
_STATE_BY_OPENER = {
    "'": _TEXT,
    '"': _NAME,
    "$": _BODY,
    "-": _LINE_COMMENT,
    "\\": _LINE_COMMENT,
}
_DELIMITER_PATTERNS = [
    r"""['"\\]|--|/\*|\$\w*\$""",
    "'",
    '"',
    r"\$\w*\$",
    r"[\r\n]",
    *[r"/\*|\*/"] * _MAX_COMMENT_DEPTH,
]
_FIND_NEXT_DELIMITER = [re.compile(pattern).search for pattern in _DELIMITER_PATTERNS]
# Skips code along with terminated quotes and line comments, which covers nearly all of a script.
_SKIP_CODE = re.compile(
    r"""(?:[^'"\\/$-]++|'[^']*+'|"[^"]*+"|(?:--|\\)[^\r\n]*+[\r\n])*+"""
).match

# The same lexical rules as regexes. Possessive quantifiers avoid recursion on long input.
_QUOTED_PATTERN = r"'(?:[^']++|'')*+'"
_COMMENT_TEXT_PATTERN = r"[^*/]++|\*(?!/)|/(?!\*)"
_BLOCK_COMMENT_PATTERN = reduce(
    lambda inner, _: rf"/\*(?:{_COMMENT_TEXT_PATTERN}|{inner})*+\*/",
    range(_MAX_COMMENT_DEPTH),
    r"/\*",
)
_COMMENT_PATTERN = rf"(?:--|\\)[^\r\n]*+|{_BLOCK_COMMENT_PATTERN}"
_NON_COMMENT_PATTERN = (
    rf"""(?:[^'"\\/-]++|{_QUOTED_PATTERN}|"[^"]*+"|-(?!-)|/(?!\*))++"""
)
_CAST_PATTERN = r"::\s*+\w++(?:\s*+\([\d\s,]++\))?+(?:\s*+\[\s*+\])?+"
_TYPE_ANNOTATION_PATTERN = rf"(?i)({_QUOTED_PATTERN})|\bDATE\s*+(?:\(\s*+({_QUOTED_PATTERN})\s*+\)|({_QUOTED_PATTERN}))|{_CAST_PATTERN}"

_SCALAR_PATTERN = (
    rf"(?>{_QUOTED_PATTERN}|NULL|[+-]?(?:\d++\.?\d*+|\.\d++)(?:E[+-]?\d++)?)"
)
_IDENTIFIER_PATTERN = r"""(?:\w++|"\w++")"""


def _comma_separated_pattern(item_pattern: str) -> str:
    return rf"\s*+{item_pattern}\s*+(?:,\s*+{item_pattern}\s*+)*+"


_VALUE_PATTERN = rf"(?>{_SCALAR_PATTERN}|ARRAY\s*+\[(?:{_comma_separated_pattern(_SCALAR_PATTERN)}|\s*+)\])"
_ROW_PATTERN = rf"\({_comma_separated_pattern(_VALUE_PATTERN)}\)"
_TARGET_PATTERN = (
    rf"\s*+(?:{_IDENTIFIER_PATTERN}\s*+\.\s*+)?({_IDENTIFIER_PATTERN})\s*+"
)
_INSERT_PATTERN = rf"(?i)\A\s*+INSERT\s++INTO\b{_TARGET_PATTERN}(?:\(({_comma_separated_pattern(_IDENTIFIER_PATTERN)})\)\s*+)?VALUES"
_CALL_PATTERN = rf"(?i)\A\s*+CALL\b{_TARGET_PATTERN}"


class Script(NamedTuple):
    """The result of parsing SQL scripts.

    ``pos`` is the 1-based statement index across all files; ``file`` and ``line`` locate it.

    Attributes:
        requests: The ``kind`` and values of each ``row`` of each successfully parsed statement.
        unreadable: The ``text`` of each statement that failed to parse, with the ``reason``.
    """

    requests: DataFrame
    unreadable: DataFrame


def read_scripts(spark: SparkSession, paths: Sequence[str]) -> Script:
    """Parse files or directories as a single script, ordered by file path.

    Requests are not validated: dates remain strings, and omitted values are null. A value that
    cannot be cast losslessly makes the whole statement unreadable. Large files are split across
    tasks, and the semicolon after a file's last statement is optional.
    """
    unclosed_states = frozenset(range(_N_STATES)) - {_CODE, _LINE_COMMENT}
    records_df = read_records(
        spark, paths, QuoteStateMachine(";", _N_STATES, _advance_state, unclosed_states)
    )
    # Materialize first, because a global sort scans its input twice: once to sample, once to sort.
    statements_df = with_position(
        materialize(_extract_statements(records_df)), ["file", "place"]
    )
    code = F.regexp_replace(
        "text", f"({_NON_COMMENT_PATTERN})|{_COMMENT_PATTERN}", "$1 "
    )
    has_type_annotation = F.col("code").contains("::") | F.col("code").rlike(
        r"(?i)DATE\s*+[(']"
    )
    untyped_code = F.coalesce(
        F.when(
            has_type_annotation,
            F.regexp_replace("code", _TYPE_ANNOTATION_PATTERN, "$1$2$3 "),
        ),
        "code",
    )
    rows = _parse_value_rows(
        statements_df.withColumn("code", code).withColumn("code", untyped_code)
    )
    typed_df = materialize(_cast_request_values(rows))
    errors_df = (
        typed_df.where("reason IS NOT NULL")
        .groupBy("pos")
        .agg(F.min("reason").alias("reason"))
    )
    errors_df = materialize(errors_df)
    return Script(
        typed_df.drop("reason").join(errors_df, "pos", "left_anti"),
        statements_df.select("pos", "file", "line", "text").join(errors_df, "pos"),
    )


def _advance_state(state: int, text: str) -> int:
    offset = 0
    while delimiter := _FIND_NEXT_DELIMITER[state](
        text, _SKIP_CODE(text, offset).end() if state == _CODE else offset
    ):
        offset = delimiter.end()
        if state == _CODE:
            state = _STATE_BY_OPENER.get(delimiter[0][0], _BLOCK_COMMENT)
        elif delimiter[0] == "/*":
            state = min(state + 1, _N_STATES - 1)
        else:
            state = state - 1 if state > _BLOCK_COMMENT else _CODE
    return state


def _extract_statements(records_df: DataFrame) -> DataFrame:
    """Strip leading whitespace and comments from each record, and drop those left empty."""
    prefix = F.regexp_extract("text", rf"\A(?:\s++|{_COMMENT_PATTERN})*+", 0)
    trimmed_columns = {
        "line": F.col("line") + F.regexp_count("lead", F.lit("\n")),
        "text": F.expr("substr(text, length(lead) + 1)"),
    }
    return (
        records_df.withColumn("lead", prefix)
        .withColumns(trimmed_columns)
        .drop("lead")
        .where("text != ''")
    )


def _parse_value_rows(statements_df: DataFrame) -> DataFrame:
    """Explode statements into one row per value tuple, with ``cells``, ``names`` and ``kind``."""

    def extract_kind(pattern: str, kinds: Sequence[str]) -> Column:
        name = F.translate(F.lower(F.regexp_extract("code", pattern, 1)), '_"', "")
        map_args = (
            F.lit(item) for kind in kinds for item in (kind.replace("_", ""), kind)
        )
        return F.create_map(*map_args)[name]

    explicit_columns = F.regexp_extract_all(
        F.lower(F.regexp_extract("code", _INSERT_PATTERN, 2)), F.lit(r"\w+"), 0
    )
    parsed_df = statements_df.withColumns(
        {
            "kind": F.coalesce(
                extract_kind(_INSERT_PATTERN, list(TABLES)),
                extract_kind(_CALL_PATTERN, PROCEDURES),
            ),
            "named": explicit_columns,
            "body": F.regexp_replace(
                "code", rf"\A(?:{_INSERT_PATTERN}|{_CALL_PATTERN})", ""
            ),
        }
    )
    reason = (
        F.when(F.col("unclosed"), "a quote or a comment is never closed")
        .when(F.isnull("kind"), "neither an insert into a known table nor a known call")
        .when(
            ~F.col("body").rlike(rf"(?i)\A{_comma_separated_pattern(_ROW_PATTERN)}\z"),
            "the values cannot be read",
        )
    )
    is_single_row = F.substring_index("body", "(", 2) == F.col("body")
    tuples = F.when(is_single_row, F.array("body")).otherwise(
        F.regexp_extract_all("body", F.lit(f"(?i){_ROW_PATTERN}"), 0)
    )
    exploded_tuples = F.posexplode_outer(F.when(F.isnull("reason"), tuples)).alias(
        "row", "tuple"
    )
    column_names = F.when(F.size("named") > 0, F.col("named")).otherwise(
        _columns_of_kind()
    )
    return (
        parsed_df.withColumn("reason", reason)
        .select("pos", "file", "line", "kind", "named", "reason", exploded_tuples)
        .withColumn("names", column_names)
        .withColumn(
            "cells", F.regexp_extract_all("tuple", F.lit(f"(?i){_VALUE_PATTERN}"), 0)
        )
    )


def _columns_of_kind() -> Column:
    map_entries = (
        f"'{kind}', array({str(list(names))[1:-1]})"
        for kind, names in REQUEST_KINDS.items()
    )
    return F.expr(f"map({', '.join(map_entries)})[kind]")


def _cast_request_values(rows: DataFrame) -> DataFrame:
    """Cast cells to the request value columns, setting ``reason`` on a schema mismatch."""
    has_valid_columns = F.size(
        F.array_intersect("names", _columns_of_kind())
    ) == F.size("names")
    has_valid_count = F.size("cells").between(F.size("named"), F.size("names"))
    reason = F.when(~has_valid_columns, "a column is unknown or repeated").when(
        ~has_valid_count, "the number of values is not that of the columns"
    )
    rows = rows.withColumn("reason", F.coalesce("reason", reason))

    def parse_cell(cell: Column) -> Column:
        items = F.transform(
            F.regexp_extract_all(cell, F.lit(f"(?i){_SCALAR_PATTERN}"), 0), _unquote
        )
        is_list = cell.endswith("]")
        items = F.when(is_list, items).otherwise(F.array(_unquote(cell)))
        return F.struct(is_list.alias("is_list"), items.alias("items"))

    cells_by_name = F.map_from_arrays(
        F.slice("names", 1, F.size("cells")), F.transform("cells", parse_cell)
    )
    rows = rows.withColumn("by_name", F.when(F.isnull("reason"), cells_by_name))
    # Map lookups are linear scans, so extract each cell only once.
    rows = rows.withColumns({name: F.col("by_name")[name] for name in VALUE_COLUMNS})
    values, cast_errors = zip(
        *(_cast_cell(F.col(name), name) for name in VALUE_COLUMNS)
    )
    reason = F.coalesce("reason", *cast_errors).alias("reason")
    return rows.select(
        "pos", F.expr("row + 1 AS row"), "file", "line", "kind", *values, reason
    )


def _unquote(constant: Column) -> Column:
    unquoted = F.replace(
        constant.substr(F.lit(2), F.length(constant) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(constant.startswith("'"), unquoted).when(
        F.upper(constant) != "NULL", constant
    )


def _cast_cell(cell: Column, name: str) -> tuple[Column, Column]:
    """Return the cell cast to its column's type, and an error if the cast is invalid or lossy."""
    target_type = REQUEST_COLUMNS[name]
    item_type = target_type.removeprefix("array<").removesuffix(">")

    def is_lossy_cast(item: Column) -> Column:
        value = item.try_cast(item_type)
        is_rounded = (
            value != item.try_cast("decimal(38,20)")
            if item_type == MONEY_TYPE
            else False
        )
        return item.isNotNull() & (value.isNull() | is_rounded)

    first_item = F.get(cell["items"], 0)
    if item_type == target_type:
        value, is_invalid = first_item, cell["is_list"] | is_lossy_cast(first_item)
    else:
        value = F.when(cell["is_list"], cell["items"])
        is_invalid = F.when(cell["is_list"], F.exists(value, is_lossy_cast)).otherwise(
            first_item.isNotNull()
        )
    return value.try_cast(target_type).alias(name), F.when(
        is_invalid, f"{name} cannot hold its value"
    )
