"""Test helpers for building small tables from Python rows and comparing results."""

from collections import Counter
from datetime import UTC, date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from motorpool.schema import DECLARED_COLUMNS, MONEY_TYPE, TABLES
from motorpool.sources import Tables

EXPORTED_TABLES = [*TABLES, "requests"]

_ARROW_SCALAR_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
}
_ARROW_TYPES = _ARROW_SCALAR_TYPES | {
    f"array<{name}>": pa.list_(type_) for name, type_ in _ARROW_SCALAR_TYPES.items()
}


def day(text):
    return date.fromisoformat(text)


def _to_arrow_table(columns, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: _ARROW_TYPES[type_] for name, type_ in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts and a DDL schema such as ``"a int, b string"``."""
    return spark.createDataFrame(
        _to_arrow_table(dict(field.split() for field in schema.split(", ")), rows)
    )


def make_tables(spark, **rows):
    """Create the rental tables from lists of tuples or dicts. Omitted tables are empty."""
    dataframes = {
        name: spark.createDataFrame(_to_arrow_table(DECLARED_COLUMNS[name], records))
        for name, records in rows.items()
    }
    return Tables(spark, dataframes)


def write_rows(path, table_name, rows):
    pq.write_table(_to_arrow_table(DECLARED_COLUMNS[table_name], rows), path)


def write_export(export_dir, dataset):
    """Write a mapping of table names to rows as a Parquet export and return its path."""
    export_dir.mkdir(exist_ok=True)
    for name in EXPORTED_TABLES:
        write_rows(export_dir / f"{name}.parquet", name, dataset.get(name, []))
    return str(export_dir)


def read_export(export_dir):
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in EXPORTED_TABLES
    }


def make_requests(kind, requests, start=1):
    """Build sequentially numbered requests of one kind from dicts of column values."""
    return [
        {"seq": seq, "kind": kind, **values}
        for seq, values in enumerate(requests, start)
    ]


def run_sql(export_dir, query):
    """Run a SQL query in DuckDB against the tables of an export."""
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(rows):
    """Return the rows of a DataFrame or an Arrow table as dicts."""
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def to_multiset(rows, columns=None):
    """Convert a DataFrame, an Arrow table, or a list of dicts or tuples to a multiset of tuples."""
    rows = rows if isinstance(rows, list) else records(rows)
    values = (
        [row.get(name) for name in columns or row] if isinstance(row, dict) else row
        for row in rows
    )
    return Counter(tuple(map(_normalize_value, row)) for row in values)


def assert_same_rows(actual, expected, columns=None):
    actual = to_multiset(actual, columns)
    expected = to_multiset(expected, columns)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"


def assert_matches_sql(result_df, export_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = run_sql(export_dir, query)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_list(actual_field.type):
            assert (
                actual_field.type.value_type == expected_field.type.value_type
            ), actual_field.name
        elif not pa.types.is_timestamp(actual_field.type):
            assert actual_field.type == expected_field.type, actual_field.name
    assert_same_rows(actual, expected)


def get_query_plan(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
