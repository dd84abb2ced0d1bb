"""Load an export into a store, enforcing referential integrity and all business rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from motorpool.admission.screening import join_lookup, reject_rows
from motorpool.operators.calendars import (
    with_booked_span,
    with_span,
    materialize_with_start_pages,
)
from motorpool.operators.claims import build_day_claims, find_rejected_requests
from motorpool.operators.joins import union_by_name
from motorpool.schema import ASSIGNS, HANDOVER, HIRES, POOL_KEY, TABLES, Table
from motorpool.scratch import materialize, scratch_scope
from motorpool.session import run_concurrently
from motorpool.sources import Source, Store, Tables, open_store

_JOB_NAME = "load under rules"
_CHILD_TABLES = [table for table in TABLES.values() if table.parents]

# Per-table SQL predicates for rows that are inconsistent with their booking.
_MISMATCH_CONDITIONS = {
    "assigns": " OR ".join(
        f"car_details_{column} != bookings_{column}" for column in POOL_KEY
    ),
    "handover": "employees_zip != bookings_zip",
    "hires": "fromdate < bookings_sdate OR datediff(todate, bookings_sdate) > bookings_days",
}


def load_under_rules(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Load the rows that would pass all constraints if inserted one by one, parent tables first.

    Rejected rows are quarantined with all columns in ``refused_<table>``. The result lists them
    with their ``cause``: a missing or rejected parent, a mismatch with the booking, or an overlap
    with an accepted row that has a lower key. The load is idempotent: a rerun only returns the
    same report.
    """
    store = open_store(spark, source, store_dir)
    if not store.has_done(_JOB_NAME):
        with scratch_scope(spark):
            _load(store)
    return union_by_name(
        store[f"refused_{table.name}"].selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS row_key",
            "cause",
        )
        for table in _CHILD_TABLES
    )


def _load(store: Store) -> None:
    accepted = {name: store[name] for name in TABLES}
    rejected = {}
    for depth in sorted({table.depth for table in _CHILD_TABLES}):
        level_tables = [table for table in _CHILD_TABLES if table.depth == depth]
        validators = [
            partial(_judge, table, store.replacing(**accepted))
            for table in level_tables
        ]
        for table, rows in zip(level_tables, run_concurrently(store.spark, validators)):
            accepted[table.name] = rows.where("cause IS NULL").drop("cause")
            rejected[f"refused_{table.name}"] = rows.where("cause IS NOT NULL")
    store.commit(replace=accepted | rejected, job=_JOB_NAME)


def _judge(table: Table, kept: Tables) -> DataFrame:
    """Validate all rows of ``table``, adding a rejection ``cause`` that is null for valid rows."""
    rows = kept[table.name]
    for parent in table.parents:
        rows = join_lookup(rows, kept[parent.name], parent.key, parent.name)
    if table in (HANDOVER, HIRES):
        rows = join_lookup(rows, kept.bookings, ["bid"], "bookings")
    is_orphan = " OR ".join(
        f"{parent.name}_{parent.key[0]} IS NULL" for parent in table.parents
    )
    rows = reject_rows(
        rows,
        {
            "parent": is_orphan,
            "mismatch": _MISMATCH_CONDITIONS.get(table.name, "false"),
        },
    )
    if table is ASSIGNS:
        rows = _reject_overlaps(
            with_booked_span(rows, prefix="bookings_"), table, "plate"
        )
    elif table is HIRES:
        rows = _reject_overlaps(with_span(rows, "fromdate", "todate"), table, "eid")
    return materialize(rows.selectExpr(*table.columns, "reason AS cause"))


def _reject_overlaps(spans: DataFrame, table: Table, owner: str) -> DataFrame:
    projected = spans.selectExpr(
        *table.columns, "bid AS seq", "first_day", "last_day", "reason"
    )
    spans, start_pages = materialize_with_start_pages(projected)
    rejected = find_rejected_requests(
        build_day_claims(spans.where("reason IS NULL"), owner, start_pages)
    )
    flagged = spans.join(rejected.selectExpr("seq", "true AS lost"), "seq", "left")
    return reject_rows(flagged, {"clash": "lost"})
