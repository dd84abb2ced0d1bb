"""Jobs that assign cars to bookings and report car and driver availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.admission.calendars import commit_changes, get_car_reservations
from motorpool.functions.dates import end_date
from motorpool.functions.money import rent, total
from motorpool.operators.availability import with_free_units
from motorpool.operators.calendars import with_booked_span, materialize_with_start_pages
from motorpool.operators.claims import build_day_claims, find_rejected_requests
from motorpool.operators.first_fit import first_fit
from motorpool.operators.joins import join_summary, skew_safe_semi_join
from motorpool.operators.overlaps import find_blocking_spans
from motorpool.rentals import booking_backlog, driver_spans
from motorpool.schema import MODEL_KEY, POOL_KEY
from motorpool.scratch import materialize, scratch_scope
from motorpool.sources import Patch, Source, Tables, open_store, open_tables


def allocate(tables: Tables, closed: bool = False) -> DataFrame:
    """Compute a ``plate`` (or null) for each unassigned booking without saving the assignments.

    Bookings are processed in ``bid`` order and get the lowest available plate in their pool. A
    rental may end on the day the car's next one starts, but not start on the day the previous ends.

    Args:
        closed: Disallow back-to-back rentals on either side.
    """
    requests = with_booked_span(booking_backlog(tables), with_end_day=closed)
    requests = requests.withColumn("hold_until", F.col("first_day") + F.col("days"))
    reservations = get_car_reservations(tables, with_end_day=True)
    return first_fit(
        requests, tables.car_details, reservations, POOL_KEY, "bid", "plate"
    )


def auto_assign(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    closed: bool = False,
) -> DataFrame:
    """Assign each unassigned booking the lowest available plate in its pool and commit the result.

    Returns every previously unassigned booking, with a null ``plate`` if no car was available.
    """
    store = open_store(spark, source, store_dir)
    with scratch_scope(spark) as retain:
        assignments = retain(allocate(store, closed).select("bid", "plate"))
    commit_changes(store, append={"assigns": assignments.where("plate IS NOT NULL")})
    return assignments


def auto_assign_closed(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Assign cars using closed intervals, which disallows back-to-back rentals on either side."""
    return auto_assign(spark, source, store_dir, closed=True)


def auto_assign_revenue_gain(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per location, revenue gained by allocating the backlog and lost to unfilled bookings."""
    tables = open_tables(spark, source)
    with scratch_scope(spark) as retain:
        agg_exprs = [
            F.count("*").alias("n"),
            F.expr("sum(hold_until - first_day) AS days"),
        ]
        per_car = retain(allocate(tables).groupBy(*POOL_KEY, "plate").agg(*agg_exprs))
    is_assigned = F.isnotnull("plate")
    return (
        per_car.join(tables.car_models, MODEL_KEY, "left")
        .groupBy("zip")
        .agg(
            F.expr("sum(IF(plate IS NULL, 0, n)) AS n_assigned"),
            total(F.when(is_assigned, rent())).alias("rent_gained"),
            F.expr("sum(IF(plate IS NULL, n, 0)) AS n_skipped"),
            total(F.when(~is_assigned, rent())).alias("rent_lost"),
            F.count("plate").alias("n_cars_used"),
        )
    )


def repair_double_bookings(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Release conflicting assignments so that no car is double-booked, and commit the changes.

    In ``bid`` order, an assignment is kept unless it overlaps a previously kept one. Released
    assignments are appended to ``released_assigns`` with the lowest such ``bid`` as ``blocked_by``.
    """
    store = open_store(spark, source, store_dir)
    with scratch_scope(spark) as retain:
        rentals, start_pages = materialize_with_start_pages(get_car_reservations(store))
        claims = build_day_claims(
            rentals.withColumnRenamed("bid", "seq"), "plate", start_pages
        )
        rejected = materialize(
            rentals.join(find_rejected_requests(claims).toDF("bid"), "bid", "left_semi")
        )
        accepted = skew_safe_semi_join(rentals, rejected, ["plate"]).join(
            rejected, "bid", "left_anti"
        )
        with_blockers = rentals.join(
            find_blocking_spans(rejected, accepted, "plate", "bid", start_pages),
            "bid",
            "left",
        )
        results = retain(
            with_blockers.selectExpr(
                "bid", "plate", "blocker IS NULL AS kept", "blocker AS blocked_by"
            )
        )
    released = results.where("NOT kept").drop("kept")
    commit_changes(
        store,
        append={"released_assigns": released},
        patch={"assigns": Patch.removing(released.select("bid"))},
    )
    return results


def unassigned_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unassigned booking with the number of cars in its pool."""
    tables = open_tables(spark, source)
    pool_sizes = tables.car_details.groupBy(*POOL_KEY).agg(
        F.count("*").alias("pool_cars")
    )
    backlog = join_summary(
        booking_backlog(tables), pool_sizes, POOL_KEY, "left"
    ).fillna({"pool_cars": 0})
    return backlog.select(
        "bid", "sdate", end_date().alias("edate"), *POOL_KEY, "pool_cars"
    )


def free_cars_per_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the available car count and lowest plate for each unassigned booking independently."""
    tables = open_tables(spark, source)
    requests = with_booked_span(booking_backlog(tables))
    requests = materialize(requests.select("bid", *POOL_KEY, "first_day", "last_day"))
    reservations = get_car_reservations(tables, with_end_day=True)
    availability = with_free_units(
        requests, tables.car_details, reservations, POOL_KEY, "plate"
    )
    return availability.selectExpr("bid", "n_free", "first_free AS first_plate")


def free_drivers_per_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Count local drivers available for the full duration of each assigned booking with no hire."""
    tables = open_tables(spark, source)
    assigned = tables.bookings.join(tables.assigns, "bid", "left_semi")
    requests = with_booked_span(
        assigned.join(tables.hires, "bid", "left_anti"), with_end_day=True
    )
    requests = materialize(requests.select("bid", "zip", "first_day", "last_day"))
    drivers = tables.employees.join(tables.drivers, "eid", "left_semi")
    availability = with_free_units(
        requests, drivers, driver_spans(tables), ["zip"], "eid"
    )
    return availability.selectExpr("bid", "n_free", "first_free AS first_eid")
