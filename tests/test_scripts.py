"""Tests for exact SQL script parsing. All statements are synthetic, many deliberately invalid."""

import random
import re
from decimal import Decimal

import pytest

from motorpool.plans.intake import replay_request_log
from motorpool.plans.scripts import import_sql_script
from motorpool.sources import Store, open_store
from motorpool.sources import scripts as reader
from tests.branch import branch
from tests.support import assert_same_rows, make_tables, records

VALID_SCRIPT = r"""
\echo it's for the client; not for us
-- INSERT INTO drivers VALUES (0, 'it''s commented out');
insert into CarModels values ('it''s', 'a;b -- c /* d', +5, 1e3, 50.5) ;;
/* a ; ' /* nested ; */ comment */ INSERT INTO public."hires" (ToDate, "bid", fromdate)
    VALUES (DATE ( '2024-02-30' ), /* why; */ -7, date '2024-01-01'::date); -- don't
CALL Add_Employees(ARRAY[1, NULL]::BIGINT[], array['NULL', '', 'x]', 'DATE(''y'')::int'],
    ARRAY[]::INT[], null::int[]);
INSERT INTO drivers VALUES (1, 'back\'), ('2', NULL), (3, 'NULL'), (4);
call return_car(8, 9) -- no semicolon; at the end"""

INVALID_STATEMENTS = {
    "DELETE FROM drivers": "neither",
    "INSERT INTO nobody VALUES (1)": "neither",
    "CALL drivers(1, 'a')": "neither",
    "CREATE PROCEDURE p() AS $$ BEGIN; INSERT INTO drivers VALUES (5, 'a'); END $$": "neither",
    "INSERT INTO drivers VALUES (1 + 1, 'a')": "cannot be read",
    "INSERT INTO drivers VALUES (1, 'a' 'b')": "cannot be read",
    "INSERT INTO drivers VALUES (1, 'a', 'b')": "number of values",
    "INSERT INTO drivers (eid, pdvl) VALUES (1)": "number of values",
    "INSERT INTO drivers (eid, eid) VALUES (1, 2)": "unknown or repeated",
    "INSERT INTO drivers (bid) VALUES (1)": "unknown or repeated",
    "INSERT INTO drivers VALUES (1, 'fine'), (1.5, 'a')": "eid cannot",
    "INSERT INTO drivers VALUES (99999999999999999999, 'a')": "eid cannot",
    "INSERT INTO drivers VALUES (1, ARRAY['a'])": "pdvl cannot",
    "INSERT INTO returned VALUES (1, 1, 'a', 0.005)": "cost cannot",
    "CALL add_employees(7)": "eids cannot",
    "CALL add_employees(ARRAY['x'])": "eids cannot",
    "INSERT INTO drivers VALUES (1, 'never closed)": "never closed",
}


def run_import(spark, base_dir, *scripts):
    (base_dir / "scripts").mkdir()
    for index, script in enumerate(scripts):
        (base_dir / "scripts" / f"{index} [é].sql").write_bytes(script.encode())
    store_path = str(base_dir / "store")
    df = import_sql_script(
        spark, make_tables(spark), [str(base_dir / "scripts")], store_path
    )
    imported = [
        {name: v for name, v in row.items() if v is not None} for row in records(df)
    ]
    return sorted(imported, key=lambda row: (row["pos"], row.get("eid"))), Store(
        spark, store_path
    )


def test_parses_all_literal_and_comment_forms(spark, tmp_path):
    imported, store = run_import(spark, tmp_path, "﻿" + VALID_SCRIPT)
    assert store["script_quarantine"].collect() == []
    model = {"brand": "it's", "model": "a;b -- c /* d", "capacity": 5, "deposit": 1000}
    arrays = {
        "eids": [1, None],
        "enames": ["NULL", "", "x]", "DATE('y')::int"],
        "ephones": [],
    }
    assert imported == [
        {"pos": 1, "kind": "car_models", **model, "daily": Decimal("50.5")},
        {
            "pos": 2,
            "kind": "hires",
            "bid": -7,
            "fromdate": "2024-01-01",
            "todate": "2024-02-30",
        },
        {"pos": 3, "kind": "add_employees", **arrays},
        {"pos": 4, "kind": "drivers", "eid": 1, "pdvl": "back\\"},
        {"pos": 4, "kind": "drivers", "eid": 2},
        {"pos": 4, "kind": "drivers", "eid": 3, "pdvl": "NULL"},
        {"pos": 4, "kind": "drivers", "eid": 4},
        {"pos": 5, "kind": "return_car", "bid": 8, "eid": 9},
    ]
    assert sorted({row["line"] for row in records(store["script_requests"])}) == [
        4,
        5,
        7,
        9,
        10,
    ]


def test_invalid_statements_are_quarantined_without_failing_import(spark, tmp_path):
    script = "".join(
        f"{stmt};\nINSERT INTO drivers VALUES (1, 'a');\n"
        for stmt in INVALID_STATEMENTS
    )
    imported, store = run_import(spark, tmp_path, script)
    assert [row["pos"] for row in imported] == list(
        range(2, 2 * len(INVALID_STATEMENTS) + 1, 2)
    )
    quarantined = records(store["script_quarantine"].orderBy("pos"))
    assert [row["text"] for row in quarantined] == list(INVALID_STATEMENTS)
    for row in quarantined:
        assert INVALID_STATEMENTS[row["text"]] in row["reason"]
        assert row["line"] == row["pos"] and row["file"].endswith("/0 [é].sql")


def test_parallel_read_of_large_files_preserves_statement_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 9000})
    rng = random.Random(4)
    tokens = ["'", ";", "--", "/*", "*/", "\n", "\r", "\\", '"', "$$", "é🚗", "a", ");"]
    texts = ["".join(rng.choices(tokens, k=rng.choice([0, 3, 40]))) for _ in range(600)]
    texts[100], texts[200] = "';" * 15_000, "x" * 30_000
    escaped = enumerate(text.replace("'", "''") for text in texts)
    statements = [
        f"INSERT INTO drivers -- ;'\nVALUES ({n}, '{text}'); /*;'*/"
        for n, text in escaped
    ]
    imported, _ = run_import(
        spark, tmp_path, "".join(statements[:400]), "", "".join(statements[400:])
    )
    assert [(row["pos"], row["pdvl"]) for row in imported] == list(enumerate(texts, 1))


def test_fast_path_skips_closed_quotes_without_changing_lexer_state(monkeypatch):
    statement = "-- it's\nINSERT INTO \"drivers\" VALUES (1, 'a''b')"
    assert reader._SKIP_CODE(statement, 0).end() == len(statement)
    rng = random.Random(5)
    tokens = [*"'\"\\-/*$\n\ra ", "--", "/*", "*/", "$$"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000)]
    cases = [(state, text) for state in range(reader._N_STATES) for text in texts]
    fast_path_states = [reader._advance_state(*case) for case in cases]
    monkeypatch.setattr(reader, "_SKIP_CODE", re.compile("").match)
    assert fast_path_states == [reader._advance_state(*case) for case in cases]


def test_parentheses_in_string_literals_do_not_create_rows(spark, tmp_path):
    script = "CALL return_car(1, 1, '(2), (3)'); INSERT INTO drivers VALUES (4, ')'), (5, '::x')"
    imported, _ = run_import(spark, tmp_path, script)
    assert [row.get("ccnum") or row["pdvl"] for row in imported] == [
        "(2), (3)",
        ")",
        "::x",
    ]


def test_script_is_enqueued_once_and_can_be_replayed(spark, tmp_path):
    (tmp_path / "a.sql").write_text(
        "INSERT INTO Drivers VALUES (2, 'new'), (2, 'again'), (9, 'x')"
    )
    store = open_store(spark, branch(spark, requests=[{"seq": 40, "kind": "?"}]))
    for _ in range(2):
        import_sql_script(spark, store, [str(tmp_path / "a.sql")], enqueue=True)
    expected = [(40, False), (41, True), (42, False), (43, False)]
    assert_same_rows(replay_request_log(spark, store), expected, ["seq", "accepted"])
    assert_same_rows(store.drivers, [(1, "licence"), (2, "new")])


@pytest.mark.parametrize(
    "scripts", [[], ["-- nothing;\n ;"]], ids=["no files", "no statements"]
)
def test_empty_input_produces_no_rows(spark, tmp_path, scripts):
    imported, store = run_import(spark, tmp_path, *scripts)
    assert imported == store["script_quarantine"].collect() == []
