"""Data quality: constraint validation and cross-table reconciliation.

An *incoming row* is a request whose kind is a table name. These jobs check all incoming rows in one
batch and only report violations; :mod:`motorpool.plans.intake` accepts or rejects the requests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.calendars import commit_changes
from motorpool.defaults import RUN_DATE
from motorpool.functions.dates import parse_date
from motorpool.functions.money import balance
from motorpool.operators.joins import join_summary, union_by_name, skew_safe_semi_join
from motorpool.operators.reconcile import compare_ordered, compare_unordered
from motorpool.rentals import employee_references
from motorpool.schema import DATE_COLUMNS, MODEL_KEY, TABLES, Table, key_as_text
from motorpool.scratch import materialize, scratch_scope
from motorpool.session import run_concurrently
from motorpool.sources import Patch, Source, Tables, open_store, open_tables
from motorpool.sources.requests import filter_by_kind, with_parsed_dates


def _evaluate_checks(
    incoming: DataFrame, exprs_by_table: Mapping[str, list[str]]
) -> DataFrame:
    """Evaluate each table's SQL expressions on its incoming rows; return a row per non-null result.

    One scan covers all tables, and only the non-null results are shuffled for deduplication.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN array({', '.join(exprs)})"
        for name, exprs in exprs_by_table.items()
    )
    finding_sql = f"explode(CASE kind {cases} END) AS finding"
    return (
        incoming.selectExpr("seq", "kind AS table_name", finding_sql)
        .dropna()
        .distinct()
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Each required value that an incoming row lacks, or gives as a date that cannot be read."""
    incoming = filter_by_kind(open_tables(spark, source).requests, *TABLES)
    incoming = incoming.withColumns(
        {f"read_{name}": parse_date(name) for name in DATE_COLUMNS}
    )

    def build_check(column: str) -> str:
        value = f"read_{column}" if column in DATE_COLUMNS else column
        problem = f"IF({column} IS NULL, 'null', 'bad_date') AS problem"
        return (
            f"IF({value} IS NULL, struct('{column}' AS column_name, {problem}), NULL)"
        )

    checks = {
        name: [build_check(column) for column in table.required]
        for name, table in TABLES.items()
    }
    return _evaluate_checks(incoming, checks).select("seq", "table_name", "finding.*")


def check_row_predicate(
    spark: SparkSession, source: Source, today: date = RUN_DATE
) -> DataFrame:
    """Report CHECK constraint violations in incoming rows. A null check result passes."""
    incoming = with_parsed_dates(
        filter_by_kind(open_tables(spark, source).requests, *TABLES)
    )
    checks = {
        name: [
            f"IF({violation_sql}, '{column}', NULL)"
            for column, violation_sql in table.failed_checks(today).items()
        ]
        for name, table in TABLES.items()
    }
    return _evaluate_checks(incoming, checks).withColumnRenamed(
        "finding", "column_name"
    )


def _key_fields_sql(key: Sequence[str]) -> str:
    return ", ".join(key_as_text(key))


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report incoming rows whose primary key is null, already stored or duplicated in the batch."""
    tables = open_tables(spark, source)
    key = ["table_name", "key1", "key2"]
    key_exprs = {
        name: [f"struct({_key_fields_sql(table.key)})"]
        for name, table in TABLES.items()
    }
    incoming = _evaluate_checks(filter_by_kind(tables.requests, *TABLES), key_exprs)
    incoming = materialize(incoming.select("seq", "table_name", "finding.*"))
    incoming = incoming.withColumn("null_key", F.expr("key1 IS NULL OR key2 IS NULL"))
    non_null_keys = incoming.where("NOT null_key")
    stored_keys = union_by_name(
        tables[name].selectExpr(f"'{name}' AS table_name", f"{key_sql} AS key")
        for name, [key_sql] in key_exprs.items()
    ).select("table_name", "key.*")
    duplicate_keys = (
        union_by_name(
            [non_null_keys, skew_safe_semi_join(stored_keys, non_null_keys, key)]
        )
        .groupBy(*key)
        .agg(
            F.expr("count_if(seq IS NULL) AS n_stored"),
            F.expr("count(seq) - 1 AS n_others"),
        )
        .where("n_stored + n_others > 0")
    )
    violations = join_summary(incoming, duplicate_keys, key, "left").where(
        "null_key OR n_stored IS NOT NULL"
    )
    return violations.selectExpr(
        "seq",
        "table_name",
        "null_key",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_others, 0) AS n_other_requests",
    )


def _union_stored_and_incoming(
    tables: Tables, names: list[str], columns: list[str]
) -> DataFrame:
    """Union stored and incoming rows, tagged by ``table_name``; ``seq`` is null for stored rows."""
    incoming = filter_by_kind(tables.requests, *names).selectExpr(
        "kind AS table_name", *columns, "seq"
    )
    stored = (
        tables[name].selectExpr(f"'{name}' AS table_name", *columns) for name in names
    )
    return union_by_name([incoming, *stored])


def _count_by_origin(df: DataFrame, *key: str) -> DataFrame:
    """Count stored rows and requests by ``key``, deduplicating redelivered requests."""
    per_request = df.groupBy(*key, "seq").count()
    return per_request.groupBy(*key).agg(
        F.expr("sum(IF(seq IS NULL, count, 0)) AS n_stored"),
        F.count("seq").alias("n_requests"),
        F.min("seq").alias("first_seq"),
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate location names and licences across stored and incoming rows."""
    tables = open_tables(spark, source)
    values = union_by_name(
        _union_stored_and_incoming(tables, [name], [column]).selectExpr(
            "table_name",
            f"'{column}' AS column_name",
            f"{column} AS duplicate_value",
            "seq",
        )
        for name, table in TABLES.items()
        for column in table.unique
    ).where("duplicate_value IS NOT NULL")
    counts = _count_by_origin(values, "table_name", "column_name", "duplicate_value")
    return counts.where("n_stored + n_requests > 1")


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Report each missing parent key with counts of the stored and incoming rows referencing it."""
    tables = open_tables(spark, source)
    orphans = []
    for name, parent in TABLES.items():
        children = [child.name for child in TABLES.values() if parent in child.parents]
        if children:
            key = list(parent.key)
            foreign_keys = _union_stored_and_incoming(tables, children, key).dropna(
                subset=key
            )
            unmatched = foreign_keys.join(
                _union_stored_and_incoming(tables, [name], key), key, "left_anti"
            )
            finding_sql = (
                f"struct('{name}' AS parent_table, {_key_fields_sql(key)}) AS missing"
            )
            orphans.append(unmatched.selectExpr("table_name", finding_sql, "seq"))
    counts = _count_by_origin(union_by_name(orphans), "table_name", "missing")
    return counts.select("table_name", "missing.*", "n_stored", "n_requests")


def restrict_referenced(spark: SparkSession, source: Source) -> DataFrame:
    """Report each employee's reference counts and whether they can be deleted or re-keyed."""
    return employee_references(open_tables(spark, source))


def quarantine_orphans(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Write a consistent copy of the tables, removing orphans and cascading to dependent rows.

    Removed rows are appended in full to ``orphaned_<table>``. The result lists them with
    ``removal_round``: 1 if a parent is missing, otherwise the earliest parent's round plus 1.
    The foreign key graph is acyclic, so one pass in topological order finds them all. For tables
    already in the store, only files containing a removed row are rewritten.
    """
    store = open_store(spark, source, store_dir)
    child_tables = [table for table in TABLES.values() if table.parents]
    with scratch_scope(spark):
        removed: dict[str, DataFrame] = {}
        for depth in sorted({table.depth for table in child_tables}):
            level = [table for table in child_tables if table.depth == depth]
            orphans = run_concurrently(
                spark, [partial(_find_orphaned_rows, store, t, removed) for t in level]
            )
            removed |= {table.name: df for table, df in zip(level, orphans)}
        tables_to_copy = [
            name for name in TABLES if name not in removed and not store.holds(name)
        ]
        commit_changes(
            store,
            append={f"orphaned_{name}": df for name, df in removed.items()},
            replace={name: store[name] for name in tables_to_copy},
            patch={
                t.name: Patch.removing(removed[t.name].select(*t.key))
                for t in child_tables
            },
        )
    return union_by_name(
        store[f"orphaned_{table.name}"].selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS row_key",
            "removal_round",
        )
        for table in child_tables
    )


def _find_orphaned_rows(
    tables: Tables, table: Table, removed: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows of ``table`` with a parent row that is missing or in ``removed``."""
    df, round_exprs = tables[table.name], []
    for parent in table.parents:
        key = list(parent.key)
        parent_keys = tables[parent.name].selectExpr(*key, f"true AS has_{parent.name}")
        df = df.join(parent_keys, key, "left")
        round_exprs.append(f"IF(has_{parent.name}, NULL, 1)")
        if parent.name in removed:
            removed_keys = removed[parent.name].selectExpr(
                *key, f"removal_round AS lost_{parent.name}"
            )
            df = df.join(removed_keys, key, "left")
            round_exprs.append(f"lost_{parent.name} + 1")
    df = df.selectExpr(
        *table.columns, f"least(NULL, {', '.join(round_exprs)}) AS removal_round"
    )
    return materialize(df.where("removal_round IS NOT NULL"))


def _union_comparisons(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"'{name}' AS comparison", "*") for name, df in results.items()
    )


def reconcile_unordered(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile returns with handovers and expected costs, and assigned with booked brands."""
    tables = open_tables(spark, source)
    booking_rates = tables.bookings.select("bid", "days", *MODEL_KEY).join(
        tables.car_models, MODEL_KEY
    )
    returns = tables.returned.join(booking_rates, "bid")
    booked_brands = tables.bookings.selectExpr("bid", "brand AS booked_brand")
    rentals = tables.assigns.join(booked_brands, "bid").join(
        tables.car_details, "plate"
    )
    comparisons = {
        "return_staff": (tables.returned.select("bid", "eid"), tables.handover),
        "return_cost": (
            returns.select("bid", "ccnum", "cost"),
            returns.select("bid", "ccnum", balance()),
        ),
        "assigned_brand": (rentals.select("brand"), rentals.select("booked_brand")),
    }
    results = run_concurrently(
        spark, [partial(compare_unordered, *args) for args in comparisons.values()]
    )
    return _union_comparisons(dict(zip(comparisons, results)))


def reconcile_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile by position: booking ID vs. date order, returns vs. handovers, drivers vs. staff."""
    tables = open_tables(spark, source)
    booking_dates = tables.bookings.select("bid", "bdate")
    licensed_employees = tables.employees.join(tables.drivers, "eid", "left_semi")
    comparisons = {
        "booking_order": (booking_dates, booking_dates, ["bid"], ["bdate", "bid"]),
        "return_staff": (
            tables.returned.select("bid", "eid"),
            tables.handover,
            ["bid"],
            ["bid"],
        ),
        "driver_keys": (
            tables.drivers.select("eid"),
            licensed_employees.select("eid"),
            ["eid"],
            ["eid"],
        ),
    }
    results = run_concurrently(
        spark, [partial(compare_ordered, *args) for args in comparisons.values()]
    )
    return _union_comparisons(dict(zip(comparisons, results)))
