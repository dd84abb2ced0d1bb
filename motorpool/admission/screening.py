"""Row-level validation that is independent of other requests of the same kind.

Each row carries a ``reason`` that is null until its first failed check. Validation uses only
joins and expressions; only rows with a null reason proceed to conflict resolution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.schema import DATE_COLUMNS, Table
from motorpool.sources import Tables


def reject_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Fill a missing ``reason`` with the first one in ``rules`` whose SQL condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    existing_reason = "reason" if "reason" in df.columns else "NULL"
    return df.withColumn(
        "reason", F.expr(f"coalesce({existing_reason}, CASE {cases} END)")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], prefix: str
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding its columns as ``<prefix>_<column>``.

    A lookup row inserted or deleted by this batch only matches requests in its validity interval.
    """
    conditions = [f"{column} = {prefix}_{column}" for column in key]
    if "since" in lookup.columns:
        conditions.append(f"({prefix}_since IS NULL OR {prefix}_since < seq)")
    if "until" in lookup.columns:
        conditions.append(f"({prefix}_until IS NULL OR seq < {prefix}_until)")
    lookup = lookup.toDF(*(f"{prefix}_{column}" for column in lookup.columns))
    return df.join(lookup, F.expr(" AND ".join(conditions)), "left")


def validate_values(df: DataFrame, table: Table, today: date) -> DataFrame:
    """Reject rows that violate a NOT NULL or CHECK constraint."""
    rules = {}
    for column in table.required:
        message = "is missing or unreadable" if column in DATE_COLUMNS else "is missing"
        rules[f"{column} {message}"] = f"{column} IS NULL"
    for column, condition in table.failed_checks(today).items():
        rules[f"{column} fails its check"] = condition
    return reject_rows(df, rules)


def validate_foreign_keys(df: DataFrame, tables: Tables, *parents: Table) -> DataFrame:
    """Reject rows with a missing parent, and add the parent columns as ``<parent>_<column>``."""
    for parent in parents:
        df = join_lookup(df, tables[parent.name], parent.key, parent.name)
        reason = f"{'/'.join(parent.key)} is not in {parent.name}"
        df = reject_rows(df, {reason: f"{parent.name}_{parent.key[0]} IS NULL"})
    return df


def validate_unique_keys(df: DataFrame, table: Table, tables: Tables) -> DataFrame:
    """Reject rows whose primary key or unique key already exists in the table."""
    for key in table.candidate_keys:
        df = join_lookup(df, tables[table.name].select(*key), key, "stored")
        reason = f"{'/'.join(key)} is already in {table.name}"
        df = reject_rows(df, {reason: f"stored_{key[0]} IS NOT NULL"})
    return df


def validate_constraints(
    df: DataFrame, table: Table, tables: Tables, today: date
) -> DataFrame:
    """Validate rows against every constraint that ``table`` declares."""
    df = validate_foreign_keys(
        validate_values(df, table, today), tables, *table.parents
    )
    return validate_unique_keys(df, table, tables)
