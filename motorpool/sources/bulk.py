"""Bulk loading of trusted rows. Rows that need validation go through ``motorpool.admission``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions.dates import parse_date
from motorpool.schema import TABLES, Table
from motorpool.sources.store import Store


def conform_to_schema(df: DataFrame, table: Table, by_name: bool = True) -> DataFrame:
    """Align and cast ``df`` to the schema of ``table``, following SQL ``INSERT`` semantics.

    Columns are matched by name or by position. Omitted optional columns are filled with null.
    The job fails on a missing required value or a value that cannot be cast, such as a date
    that is not in yyyy-MM-dd format.
    """
    if not by_name:
        if len(df.columns) > len(table.columns):
            raise ValueError(f"{table.name} has only {len(table.columns)} columns")
        df = df.toDF(*list(table.columns)[: len(df.columns)])
    unknown = [name for name in df.columns if name not in table.columns]
    missing = [name for name in table.required if name not in df.columns]
    if unknown or missing:
        raise ValueError(
            f"rows do not fit {table.name}: unknown {unknown}, missing {missing}"
        )
    source_types = dict(df.dtypes)
    return df.select(
        [_cast_column(table, name, source_types.get(name)) for name in table.columns]
    )


def _cast_column(table: Table, name: str, source_type: str | None) -> Column:
    target_type = table.columns[name]
    value = F.col(name) if source_type else F.lit(None)
    is_date_string = (source_type, target_type) == ("string", "date")
    converted = parse_date(value) if is_date_string else value.try_cast(target_type)
    is_invalid = converted.isNull() & (value.isNotNull() | (name in table.required))
    error_message = F.format_string(
        f"{table.name}.{name} cannot take %s", value.cast("string")
    )
    return (
        F.when(is_invalid, F.raise_error(error_message))
        .otherwise(converted)
        .alias(name)
    )


def append_rows(
    store: Store,
    table: str,
    df: DataFrame,
    by_name: bool = True,
    batch: str | None = None,
) -> None:
    """Append ``df`` to a rental table, casting each value to its column's type.

    Args:
        batch: An idempotency key. The append is skipped if this batch was already loaded.
    """
    job_id = f"load {table}: {batch}" if batch else None
    if job_id is None or not store.has_done(job_id):
        store.commit(
            append={table: conform_to_schema(df, TABLES[table], by_name)}, job=job_id
        )
