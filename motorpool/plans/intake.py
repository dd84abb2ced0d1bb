"""Jobs that apply the request feed to a store.

Requests are validated in ``seq`` order against the stored rows plus those accepted earlier, and a
rejected request does not block later ones. Each job commits the accepted rows, a quarantine of the
rejected requests and a journal to the store in ``store_dir``, and returns its journal entries.
Rerunning a job on the same store applies only new requests.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.batch import Policy
from motorpool.admission.calendars import (
    CAR_CALENDAR,
    DRIVER_CALENDAR,
    refresh_calendars,
)
from motorpool.admission.journal import apply_requests, verdicts
from motorpool.admission.upserts import decide_customer_upserts
from motorpool.defaults import RUN_DATE
from motorpool.functions.lists import explode_lists
from motorpool.operators.joins import union_by_name
from motorpool.schema import CAR_LISTS, STAFF_LISTS
from motorpool.sources import Source, open_store


def _apply_request_kinds(
    spark: SparkSession,
    source: Source,
    store_dir: str | None,
    kinds: Collection[str] | None,
    policy: Policy | None = None,
) -> DataFrame:
    store = open_store(spark, source, store_dir)
    apply_requests(store, store.requests, kinds, policy)
    return verdicts(store, kinds)


def build_calendars(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Build the store's car and driver calendars so that admission can prune irrelevant months.

    Streaming jobs do this automatically. Returns span, owner and day counts per calendar and start
    month.
    """
    store = open_store(spark, source, store_dir)
    refresh_calendars(store)
    spans = union_by_name(
        store.by_month(calendar.name).selectExpr(
            f"'{calendar.name}' AS calendar", f"string({calendar.owner}) AS owner", "*"
        )
        for calendar in (CAR_CALENDAR, DRIVER_CALENDAR)
    )
    return spans.groupBy("calendar", "start_month").agg(
        F.count("*").alias("n_spans"),
        F.count_distinct("owner").alias("n_owners"),
        F.expr("sum(last_day - first_day + 1) AS n_days"),
    )


def admit_customers(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    today: date = RUN_DATE,
) -> DataFrame:
    """Insert new customers, rejecting incomplete or invalid records and duplicate emails."""
    entries = _apply_request_kinds(
        spark, source, store_dir, ["customers"], Policy(today)
    )
    return entries.select("seq", "email", "dob", "accepted", "reason")


def upsert_customers(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    today: date = RUN_DATE,
) -> DataFrame:
    """Upsert sign-ups into the customers table, keeping the latest valid record per email.

    Returns the merged table, with a ``merge_action`` of inserted, updated or unchanged per row.
    """
    store = open_store(spark, source, store_dir)
    apply_requests(
        store, store.requests, ["customers"], Policy(today), decide_customer_upserts
    )
    upserts = verdicts(store, ["customers"]).where("outcome IN ('inserted', 'updated')")
    actions = upserts.groupBy("email").agg(
        F.min_by("outcome", "seq").alias("merge_action")
    )
    return store.customers.join(actions, "email", "left").fillna(
        {"merge_action": "unchanged"}
    )


def admit_master_data(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Insert locations, models, cars, employees and drivers, enforcing all their constraints."""
    kinds = ["locations", "car_models", "car_details", "employees", "drivers"]
    return _apply_request_kinds(spark, source, store_dir, kinds).select(
        "seq", "kind", "accepted", "reason"
    )


def admit_bookings(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Insert bookings for known customers, models and locations. Availability is not checked."""
    entries = _apply_request_kinds(spark, source, store_dir, ["bookings"])
    return entries.select("seq", "bid", "sdate", "bdate", "accepted", "reason")


def admit_assigns(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Assign requested cars to bookings if they match the model and location and are available."""
    entries = _apply_request_kinds(spark, source, store_dir, ["assigns"])
    return entries.select("seq", "bid", "plate", "accepted", "reason")


def admit_hires(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Hire drivers for assigned bookings, within the booked dates and without double-booking."""
    entries = _apply_request_kinds(spark, source, store_dir, ["hires"])
    return entries.select(
        "seq", "bid", "eid", "fromdate", "todate", "accepted", "reason"
    )


def admit_handovers(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Record handovers of assigned bookings by an employee of the booked location."""
    entries = _apply_request_kinds(spark, source, store_dir, ["handover"])
    return entries.select("seq", "bid", "eid", "accepted", "reason")


def admit_returned(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Record manually settled returns. Each requires a handover, and a card if payment is due."""
    entries = _apply_request_kinds(spark, source, store_dir, ["returned"])
    return entries.select("seq", "bid", "eid", "ccnum", "cost", "accepted", "reason")


def return_car(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    card_override: bool = False,
) -> DataFrame:
    """Settle returns: charge or refund the booked rent minus the deposit on the booking's card."""
    entries = _apply_request_kinds(
        spark, source, store_dir, ["return_car"], Policy(card_override=card_override)
    )
    return entries.selectExpr(
        "seq",
        "bid",
        "eid",
        "accepted",
        "settled_ccnum AS ccnum",
        "settled_cost AS cost",
        "reason",
    )


def return_car_card_override(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Settle returns, using the request's card instead of the booking's when one is provided."""
    return return_car(spark, source, store_dir, card_override=True)


def add_employees(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Insert each request's employees atomically, also adding those with a licence as drivers.

    Returns one row per inserted employee, and one row with ``pos`` 0 per rejected request.
    """
    entries = _apply_request_kinds(spark, source, store_dir, ["add_employees"])
    inserted = explode_lists(
        entries.where("accepted"), ["seq", "accepted"], STAFF_LISTS
    )
    rejected = entries.where("NOT accepted").selectExpr(
        "seq", "0 AS pos", "accepted", "reason"
    )
    return union_by_name([inserted, rejected]).select(
        "seq", "pos", "accepted", *STAFF_LISTS, "reason"
    )


def add_car(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Insert each request's new model and its cars atomically.

    Returns one row with ``pos`` 0 per request, and one row per inserted car.
    """
    entries = _apply_request_kinds(spark, source, store_dir, ["add_car"])
    request_columns = ["seq", "accepted", "brand", "model", "reason"]
    cars = explode_lists(entries.where("accepted"), request_columns, CAR_LISTS)
    rows = union_by_name([cars, entries.selectExpr(*request_columns, "0 AS pos")])
    return rows.select("seq", "pos", "accepted", "brand", "model", *CAR_LISTS, "reason")


def atomic_requests(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Apply all bulk insert requests in one commit, and count the rows that each one inserted.

    Parent rows are employees and models; child rows are drivers and cars.
    """
    entries = _apply_request_kinds(
        spark, source, store_dir, ["add_employees", "add_car"]
    )
    parent_count = "IF(kind = 'add_car', 1, array_size(eids))"
    licences = "array_compact(slice(pdvls, 1, array_size(eids)))"
    child_count = f"array_size(IF(kind = 'add_car', plates, {licences}))"
    return entries.selectExpr(
        "seq",
        "kind",
        "accepted",
        f"IF(accepted, {parent_count}, 0) AS n_parents",
        f"IF(accepted, coalesce({child_count}, 0), 0) AS n_children",
        "reason",
    )


def cascade_delete(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Delete employees and their licences, unless a handover, return or hire references them."""
    entries = _apply_request_kinds(spark, source, store_dir, ["delete_employee"])
    return entries.selectExpr(
        "seq", "eid", "outcome", "driver_changed AS driver_deleted"
    )


def cascade_update(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Re-key employees and their licences, unless they are referenced or the new key is in use."""
    entries = _apply_request_kinds(spark, source, store_dir, ["rekey_employee"])
    return entries.selectExpr(
        "seq", "eid", "new_eid", "outcome", "driver_changed AS driver_updated"
    )


def replay_rental_lifecycle(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Replay bookings, assignments, handovers and returns in order, each seeing earlier changes."""
    entries = _apply_request_kinds(
        spark, source, store_dir, ["bookings", "assigns", "handover", "return_car"]
    )
    return entries.selectExpr(
        "seq", "kind", "bid", "accepted", "settled_cost AS cost", "reason"
    )


def replay_request_log(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    today: date = RUN_DATE,
) -> DataFrame:
    """Replay the full request log to update all tables, applying each request atomically."""
    entries = _apply_request_kinds(spark, source, store_dir, None, Policy(today))
    return entries.select("seq", "kind", "accepted", "reason")
