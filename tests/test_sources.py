"""Tests that file reads, file writes and SQL queries preserve values exactly."""

import csv
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from motorpool.sources import Store
from motorpool.sources.bulk import append_rows
from motorpool.sources.csv_files import (
    choose_files,
    read_csv,
    read_large_csv,
    scan_drop_folder,
    write_csv,
)
from motorpool.sources.sql import run_query
from tests.support import assert_same_rows, make_df, make_tables, records

# Synthetic edge-case values for CSV fields.
UNQUOTED_VALUES = ["#a", " a ", "\t", "a\\", "NULL", "", "🚗", "x" * 20_000]
QUOTED_VALUES = ["a,b", '"', '"a"', 'a\\"b', "a\nb", "a\rb", "a\r\nb", "\n", ' "a"']


def test_fields_are_quoted_only_when_required(spark, tmp_path):
    df = make_df(
        spark,
        "a string, b int",
        [(text, None) for text in UNQUOTED_VALUES + QUOTED_VALUES],
    ).coalesce(1)
    write_csv(df, str(tmp_path / "out"), header=["x", "y"])
    [file] = tmp_path.glob("out/*.csv")
    fields = UNQUOTED_VALUES + [
        '"' + text.replace('"', '""') + '"' for text in QUOTED_VALUES
    ]
    assert file.read_bytes().decode() == "x,y\n" + "".join(
        f"{field},\n" for field in fields
    )


@pytest.mark.parametrize("header", [False, True])
def test_export_replaces_previous_output_and_round_trips(spark, tmp_path, header):
    output_dir = str(tmp_path / "out")
    write_csv(spark.range(1).coalesce(1), output_dir)
    rows = [(text, text) for text in UNQUOTED_VALUES + QUOTED_VALUES] + [("a", "b")]
    write_csv(
        make_df(spark, "a string, b string", rows).repartition(3), output_dir, header
    )
    assert_same_rows(read_csv(spark, output_dir, ["a", "b"], header, "\n"), rows)
    assert [file.read_text() for file in tmp_path.glob("out.replaced-*/*.csv")] == [
        "0\n"
    ]


def test_external_csv_fields_are_read_as_raw_strings(spark, tmp_path):
    rows = [("name", "n"), (" 007", "two\nlines"), ("", "NULL"), ("", "")]
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    assert_same_rows(read_csv(spark, str(tmp_path / "in.csv"), ["a", "b"]), rows)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, str(tmp_path / "in.csv"), ["a"]).collect()


@pytest.mark.parametrize(
    "ending, named", [("\n", True), ("\r\n", True), ("\r\n", False)]
)
def test_parallel_read_matches_single_task_read(
    spark, tmp_path, configure, ending, named
):
    rng = random.Random(2)
    fields = [*UNQUOTED_VALUES[:-1], *QUOTED_VALUES, '"\n"\n,"', "\n\n"]
    rows = [(str(index), *rng.choices(fields, k=2)) for index in range(3000)]
    rows[1000] = ("1000", '7,"looks","like a record"\n' * 900, "x" * 20_000)
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("n", f"two{ending}lines", "b"), *rows]
        )
        file.write(f'{ending}last,5" disk,end')
    read_args = (
        spark,
        str(tmp_path / "in.csv"),
        ["n", "a", "b"],
        True,
        ending if named else None,
    )
    single_task_rows = records(read_csv(*read_args))
    configure({"spark.sql.files.maxPartitionBytes": 8000})
    parallel_df = read_csv(*read_args)
    assert len(parallel_df.inputFiles()) > 10
    assert_same_rows(parallel_df, single_task_rows)
    if named:
        assert_same_rows(parallel_df, [*rows, ("last", '5" disk', "end")])


@pytest.mark.parametrize("broken", ["a,b,c", "a", 'a,"b'])
def test_malformed_record_in_large_csv_reports_file_and_line(spark, tmp_path, broken):
    (tmp_path / "in.csv").write_text(f'a,"b\nb"\n{broken}\na,b\n')
    with pytest.raises(PySparkException, match="line 3 of .*in.csv"):
        read_large_csv(spark, str(tmp_path), ["a", "b"]).collect()


def test_drop_folder_scan_reads_only_matching_files(spark, tmp_path):
    folder = tmp_path / "drop_2024"
    matching = ["a_2024.csv", "b [1] 100%+é_2024.csv"]
    non_matching = [
        "~$a_2024.csv",
        "a_2024.csv.bak",
        "a_2024.CSV",
        "a_2023.csv",
        "a_2024xcsv",
    ]
    for name in [
        *matching,
        *non_matching,
        "old/a_2024.csv",
        "year=_2024.csv/a_2024.csv",
    ]:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text("1\n")
    assert choose_files(spark, str(folder), ".csv", "_2024") == matching
    loaded_df = scan_drop_folder(spark, str(folder), "n int", "csv", "_2024")
    assert_same_rows(loaded_df, [(1, name) for name in matching])
    assert scan_drop_folder(spark, str(folder), "n int", "csv", "nothing").isEmpty()

    (folder / "_2024.csv").write_text("1\n")
    with pytest.raises(ValueError, match="renamed"):
        scan_drop_folder(spark, str(folder), "n int", "csv", "_2024")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_drop_folder_scan_splits_large_files_across_tasks(
    spark, tmp_path, configure, ending
):
    rng = random.Random(3)
    texts = [*UNQUOTED_VALUES[:-1], *QUOTED_VALUES]
    dates = ["2024-02-29", ""]
    amounts = ["-1.50", "7", ""]
    row_counts = {
        "b [1] 100%+é.csv": 2500,
        "large.csv": 1500,
        "small.csv": 20,
        "empty.csv": 0,
    }
    for name, n_rows in row_counts.items():
        rows = [(n, *map(rng.choice, (texts, dates, amounts))) for n in range(n_rows)]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows(["abcd", *rows])
    schema = "line int, text string, file date, row decimal(18,2)"

    def scan(name_filter=""):
        return scan_drop_folder(
            spark, str(tmp_path), schema, "csv", name_filter, True, True
        )

    single_task_rows = records(scan())
    assert len(single_task_rows) == sum(row_counts.values())
    configure({"spark.sql.files.maxPartitionBytes": 8000})
    parallel_df = scan()
    unsplit_files = {
        file.split("/")[-1]
        for file in parallel_df.inputFiles()
        if file.endswith(".csv")
    }
    assert (
        unsplit_files == {"small.csv", "empty.csv"}
        and len(parallel_df.inputFiles()) > 10
    )
    assert_same_rows(parallel_df, single_task_rows)
    assert scan("nothing").isEmpty()


@pytest.mark.parametrize("broken", ["1,b,c", "x,b", '1,"b'])
def test_malformed_record_in_large_file_fails_drop_folder_scan(
    spark, tmp_path, configure, broken
):
    (tmp_path / "in.csv").write_text('1,"b\nb"\n' * 1500 + f"{broken}\n2,b\n")
    configure({"spark.sql.files.maxPartitionBytes": 8000})
    with pytest.raises((Py4JJavaError, PySparkException), match="MALFORMED"):
        scan_drop_folder(
            spark, str(tmp_path), "n int, b string", multiline=True
        ).collect()


def test_rows_are_appended_by_position_or_by_name(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    positional_df = make_df(
        spark, "a string, b string, c string, d string", [("1", " 007", None, "9")]
    )
    named_df = make_df(spark, "zip int, ename string, eid string", [(8, "b", "2")])
    for _ in range(2):
        append_rows(store, "employees", positional_df, by_name=False, batch="first")
    append_rows(store, "employees", named_df)
    with pytest.raises(ValueError, match="missing"):
        append_rows(store, "employees", named_df.drop("zip"))
    with pytest.raises(PySparkException, match="employees.eid cannot take b"):
        append_rows(store, "employees", named_df.toDF("zip", "eid", "ename"))
    assert_same_rows(store.employees, [(1, " 007", None, 9), (2, "b", None, 8)])


@pytest.mark.parametrize(
    ("column", "value"),
    [("todate", "2024-09"), ("todate", "2024"), ("todate", None), ("bid", None)],
)
def test_partial_date_or_missing_value_fails_entire_load(
    spark, tmp_path, column, value
):
    valid_row = {
        "bid": "1",
        "eid": "2",
        "fromdate": "2024-01-01",
        "todate": "2024-09-01",
        "ccnum": "",
    }
    schema = ", ".join(f"{name} string" for name in valid_row)
    df = make_df(spark, schema, [valid_row, valid_row | {column: value}])
    with pytest.raises(
        PySparkException, match=f"hires.{column} cannot take {value or 'null'}"
    ):
        append_rows(Store(spark, str(tmp_path)), "hires", df)
    assert not Store(spark, str(tmp_path)).holds("hires")


def test_failed_export_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_csv(spark.range(2), output_dir)
    with pytest.raises(PySparkException):
        write_csv(spark.range(5).selectExpr("1 DIV (id - 4)"), output_dir)
    assert_same_rows(read_csv(spark, output_dir, ["id"]), [("0",), ("1",)])


def test_bound_parameters_are_treated_as_literals(spark):
    # Synthetic SQL injection payload.
    payload = "x' OR '1'='1\\"
    tables = make_tables(spark, drivers=[(1, payload), (2, "other"), (3, "third")])
    assert_same_rows(
        run_query(tables, "SELECT eid FROM Drivers WHERE pdvl = ?", [payload]), [(1,)]
    )
    query = "SELECT eid, array_contains(:wanted, pdvl) AS hit, :day FROM drivers WHERE eid < 3"
    first_df = run_query(
        tables, query, {"wanted": [payload, None], "day": date(2024, 2, 29)}
    )
    second_df = run_query(tables, query, {"wanted": [], "day": None})
    assert_same_rows(
        first_df, [(1, True, date(2024, 2, 29)), (2, None, date(2024, 2, 29))]
    )
    assert_same_rows(second_df, [(1, False, None), (2, False, None)])
