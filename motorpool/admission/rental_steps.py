"""Decide on the steps of a rental: booking, assignment, hire, handover and return."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.admission.batch import Batch, AdmissionResult, since_sql
from motorpool.admission.calendars import CAR_CALENDAR, DRIVER_CALENDAR
from motorpool.admission.competition import accept_first_per_claim, accept_first_per_key
from motorpool.admission.screening import (
    join_lookup,
    reject_rows,
    validate_foreign_keys,
    validate_constraints,
)
from motorpool.functions.dates import end_date
from motorpool.functions.intervals import contains
from motorpool.functions.money import balance, too_large
from motorpool.functions.ranges import Range, covering_ranges, overlaps_ranges_sql
from motorpool.operators.calendars import (
    page_sql,
    with_booked_span,
    with_span,
    materialize_with_start_pages,
)
from motorpool.operators.claims import build_day_claims
from motorpool.operators.joins import union_by_name
from motorpool.operators.key_filters import bloom_filter_condition
from motorpool.operators.overlaps import find_blocking_spans
from motorpool.rentals import car_spans, driver_spans
from motorpool.schema import (
    ASSIGNS,
    BOOKINGS,
    CAR_MODELS,
    HANDOVER,
    HIRES,
    MONEY_TYPE,
    RETURNED,
    Table,
)
from motorpool.scratch import materialize
from motorpool.sources import Tables


def decide_bookings(batch: Batch, tables: Tables) -> AdmissionResult:
    known = batch.named_in(tables, "bookings")
    rows = validate_constraints(
        batch.rows("bookings"), BOOKINGS, known, batch.policy.today
    )
    return accept_first_per_key(rows, BOOKINGS)


def decide_assigns(batch: Batch, tables: Tables) -> AdmissionResult:
    """The car must be of the booked model and location, and free; back-to-back is allowed."""
    known = batch.named_in(tables, "assigns")
    rows = validate_constraints(
        batch.rows("assigns"), ASSIGNS, known, batch.policy.today
    )
    other_model = (
        "(car_details_brand, car_details_model) != (bookings_brand, bookings_model)"
    )
    faults = {
        "the car is not of the booked model": other_model,
        "the car is parked at another location": "car_details_zip != bookings_zip",
    }
    wanted = with_booked_span(reject_rows(rows, faults), prefix="bookings_")
    held = partial(_get_reserved_cars, batch, tables)
    return _reserve_spans(
        *_validate_availability(batch, wanted, ASSIGNS, "plate", held), ASSIGNS, "plate"
    )


def _get_reserved_cars(batch: Batch, tables: Tables, days: list[Range]) -> DataFrame:
    near = tables.near_days(days)
    if CAR_CALENDAR.name not in batch.calendars:
        if not batch.is_small:
            named = bloom_filter_condition(
                tables.assigns, batch.rows("assigns").select("plate")
            )
            return car_spans(near.replacing(assigns=tables.assigns.where(named)))
        # With their size known, a few cars' assignments find their bookings without a shuffle.
        assigned = materialize(batch.matching(tables.assigns, ["plate"], "assigns"))
        return car_spans(near.replacing(assigns=assigned))
    held = [near[CAR_CALENDAR.name]]
    if "since" in tables.bookings.columns:
        # A stored assignment that had lost its booking may have got one in this batch.
        booked = tables.bookings.where("since IS NOT NULL")
        held.append(
            car_spans(batch.named_in(tables, "bookings").replacing(bookings=booked))
        )
    return batch.matching(union_by_name(held), ["plate"], "assigns")


def _get_reserved_drivers(batch: Batch, tables: Tables, days: list[Range]) -> DataFrame:
    near = tables.near_days(days)
    held = (
        near[DRIVER_CALENDAR.name]
        if DRIVER_CALENDAR.name in batch.calendars
        else driver_spans(near)
    )
    return batch.matching(held, ["eid"], "hires")


def decide_hires(batch: Batch, tables: Tables) -> AdmissionResult:
    """A hire must lie within its booking and share no day with another hire of its ``eid``."""
    return _reserve_spans(*_validate_hires(batch, tables, HIRES), HIRES, "eid")


def _validate_hires(
    batch: Batch, tables: Tables, table: Table
) -> tuple[DataFrame, set[int]]:
    known = batch.named_in(tables, "hires")
    rows = validate_foreign_keys(
        validate_constraints(batch.rows("hires"), table, known, batch.policy.today),
        known,
        BOOKINGS,
    )
    booked = ("bookings_sdate", end_date("bookings_sdate", "bookings_days"))
    rows = rows.withColumn("inside", contains(booked, ("fromdate", "todate")))
    rows = reject_rows(rows, {"the hire lies outside its booking": "NOT inside"})
    held = partial(_get_reserved_drivers, batch, tables)
    return _validate_availability(
        batch, with_span(rows, "fromdate", "todate"), HIRES, "eid", held
    )


def decide_handovers(batch: Batch, tables: Tables) -> AdmissionResult:
    """The employee must work where the car was booked."""
    known = batch.named_in(tables, "handover")
    rows = validate_constraints(
        batch.rows("handover"), HANDOVER, known, batch.policy.today
    )
    faults = {"the employee works at another location": "employees_zip != bookings_zip"}
    return accept_first_per_key(
        reject_rows(validate_foreign_keys(rows, known, BOOKINGS), faults), HANDOVER
    )


def decide_returns(batch: Batch, tables: Tables) -> AdmissionResult:
    """Returns that were settled by hand, and those to be settled here at the booked rates."""
    known = batch.named_in(tables, "returned", "return_car")
    ruling = accept_first_per_key(_validate_returns(batch, known, RETURNED), RETURNED)
    charges = ruling.added["returned"].selectExpr(
        "seq", "ccnum AS settled_ccnum", "cost AS settled_cost"
    )
    return replace(ruling, verdicts=ruling.verdicts.join(charges, "seq", "left"))


def get_candidate_work(batch: Batch, tables: Tables) -> DataFrame:
    """The handovers, returns and hires that only their employee or one another can still stop."""
    known = batch.named_in(tables, "handover", "returned", "return_car")
    unstaffed = replace(HANDOVER, parents=(ASSIGNS, BOOKINGS))
    handovers = validate_constraints(
        batch.rows("handover"), unstaffed, known, batch.policy.today
    )
    returns = _validate_returns(batch, known, replace(RETURNED, parents=()))
    hires, _ = _validate_hires(batch, tables, replace(HIRES, parents=(ASSIGNS,)))
    by_table = {
        "handover": handovers,
        "returned": join_lookup(returns, known.handover, ["bid"], "handover"),
        "hires": hires,
    }
    work = union_by_name(
        rows.withColumn("table", F.lit(name)) for name, rows in by_table.items()
    )
    return work.where("reason IS NULL").selectExpr(
        "seq",
        "'work' AS record",
        "eid",
        "bookings_zip AS zip",
        "struct(table, bid, first_day, last_day, handover_bid IS NOT NULL AS handed_over) AS work",
    )


def _validate_returns(batch: Batch, known: Tables, table: Table) -> DataFrame:
    rows = batch.rows("returned")
    if "return_car" in batch.kinds:
        rows = union_by_name([rows, _build_settled_returns(batch, known)])
    return validate_constraints(rows, table, known, batch.policy.today)


def _build_settled_returns(batch: Batch, tables: Tables) -> DataFrame:
    """The row of ``returned`` that each request to settle a return amounts to."""
    calls = validate_foreign_keys(batch.rows("return_car"), tables, BOOKINGS)
    calls = calls.withColumnsRenamed(
        {"bookings_brand": "brand", "bookings_model": "model"}
    )
    offered = ["ccnum"] if batch.policy.card_override else []
    cost = balance("car_models_daily", "bookings_days", "car_models_deposit")
    priced = validate_foreign_keys(calls, tables, CAR_MODELS).withColumn(
        "too_large", too_large(cost)
    )
    return reject_rows(
        priced, {"the cost is too large for a money column": "too_large"}
    ).select(
        "seq",
        "bid",
        "eid",
        F.coalesce(*offered, "bookings_ccnum").alias("ccnum"),
        cost.try_cast(MONEY_TYPE).alias("cost"),
        "reason",
    )


def _validate_availability(
    batch: Batch,
    wanted: DataFrame,
    table: Table,
    owner: str,
    held_on: Callable[[list[Range]], DataFrame],
) -> tuple[DataFrame, set[int]]:
    """Refuse the spans whose ``owner`` is already held. Also returns the pages where they start.

    Args:
        held_on: Gives at least those held spans that touch some ranges of days.
    """
    wanted = materialize(
        wanted.select("seq", *table.columns, "first_day", "last_day", "reason")
    )
    by_page = wanted.where("reason IS NULL").groupBy(F.expr(page_sql("first_day")))
    # At most 12 rows for each year.
    asked = by_page.agg(F.min("first_day"), F.max("last_day")).toArrow()
    pages, firsts, lasts = (column.to_pylist() for column in asked.columns)
    own_starts = set(pages)
    days = covering_ranges(firsts, lasts)
    held = held_on(days).where(overlaps_ranges_sql("first_day", "last_day", days))
    held, other_starts = materialize_with_start_pages(
        held.selectExpr(f"{since_sql(held)} AS seq", owner, "first_day", "last_day")
    )
    starts = own_starts | other_starts
    sound = wanted.where("reason IS NULL")
    blocked = find_blocking_spans(
        sound, held, owner, "seq", starts, sift=not batch.is_small
    )
    taken = {f"{owner} is taken on some of the days": "blocker < seq"}
    return (
        materialize(reject_rows(wanted.join(blocked, "seq", "left"), taken)),
        own_starts,
    )


def _reserve_spans(
    wanted: DataFrame, start_pages: set[int], table: Table, owner: str
) -> AdmissionResult:
    """Accept screened spans in order, as long as their days are free in their owner's calendar."""
    claims = build_day_claims(wanted.where("reason IS NULL"), owner, start_pages)
    return accept_first_per_claim(wanted, table, claims)
