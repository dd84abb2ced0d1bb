"""Audits for stored rows that bypassed admission checks and violate a business rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.functions import intervals
from motorpool.functions.dates import end_date
from motorpool.functions.money import as_money, balance
from motorpool.operators.calendars import date_sql, collect_start_pages
from motorpool.operators.overlaps import count_overlaps, find_overlapping_pairs
from motorpool.rentals import car_spans, driver_spans
from motorpool.schema import MODEL_KEY
from motorpool.sources import Source, Tables, open_tables
from motorpool.sources.requests import filter_by_kind, with_parsed_dates

_CONFLICT_COLUMNS = ["n_overlaps AS n_clashes", "first_overlap AS first_clash_bid"]


def _rental_overlap_args(
    tables: Tables, closed: bool = False
) -> tuple[DataFrame, str, str, set[int]]:
    """Build the overlap operator arguments for car rentals."""
    return (
        car_spans(tables, closed),
        "plate",
        "bid",
        collect_start_pages(tables.bookings, "sdate"),
    )


def _hire_overlap_args(tables: Tables) -> tuple[DataFrame, str, str, set[int]]:
    return (
        driver_spans(tables),
        "eid",
        "bid",
        collect_start_pages(tables.hires, "fromdate"),
    )


def rule_driver_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find hires that overlap another hire of the same employee, with inclusive end dates."""
    conflicts = count_overlaps(*_hire_overlap_args(open_tables(spark, source)))
    date_exprs = [
        f"{date_sql('first_day')} AS fromdate",
        f"{date_sql('last_day')} AS todate",
    ]
    return conflicts.selectExpr("bid", "eid", *date_exprs, *_CONFLICT_COLUMNS)


def rule_car_double_booking(
    spark: SparkSession, source: Source, closed: bool = False
) -> DataFrame:
    """Find assignments whose car is also assigned to an overlapping booking.

    Args:
        closed: Use closed intervals, so a rental starting on the day another ends also conflicts.
    """
    conflicts = count_overlaps(
        *_rental_overlap_args(open_tables(spark, source), closed)
    )
    end_day_expr = "last_day" if closed else "last_day + 1"
    date_exprs = [
        f"{date_sql('first_day')} AS sdate",
        f"{date_sql(end_day_expr)} AS edate",
    ]
    return conflicts.selectExpr("bid", "plate", *date_exprs, *_CONFLICT_COLUMNS)


def rule_car_double_booking_closed(spark: SparkSession, source: Source) -> DataFrame:
    """Find conflicting assignments using closed intervals, so back-to-back rentals conflict too."""
    return rule_car_double_booking(spark, source, closed=True)


def _find_conflict_pairs(
    spans: DataFrame, resource_col: str, id_col: str, pages: set[int]
) -> DataFrame:
    return find_overlapping_pairs(spans, resource_col, id_col, pages).selectExpr(
        "low_id AS bid_a",
        "high_id AS bid_b",
        resource_col,
        f"{date_sql('first_day')} AS overlap_start",
        "int(last_day - first_day + 1) AS overlap_days",
    )


def car_conflict_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping bookings for the same car, with the overlap start and length."""
    return _find_conflict_pairs(*_rental_overlap_args(open_tables(spark, source)))


def driver_conflict_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping hires of the same employee, with the overlap start and length."""
    return _find_conflict_pairs(*_hire_overlap_args(open_tables(spark, source)))


def rule_car_model(spark: SparkSession, source: Source) -> DataFrame:
    """Assignments whose car is not of the booked model, or whose car or booking is unknown."""
    tables = open_tables(spark, source)
    bookings = tables.bookings.selectExpr(
        "bid", "brand AS booked_brand", "model AS booked_model"
    )
    cars = tables.car_details.selectExpr(
        "plate", "brand AS car_brand", "model AS car_model"
    )
    joined = tables.assigns.join(bookings, "bid", "left").join(cars, "plate", "left")
    violations = joined.where(
        "(booked_brand = car_brand AND booked_model = car_model) IS NOT TRUE"
    )
    return violations.select(
        "bid", "plate", "booked_brand", "booked_model", "car_brand", "car_model"
    )


def _find_location_mismatches(
    df: DataFrame, bookings: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find rows whose zip in ``lookup`` (key, zip) differs from the booking's, or either is null."""
    join_key, zip_col = lookup.columns
    booking_zips = bookings.selectExpr("bid", "zip AS booking_zip")
    joined = df.join(booking_zips, "bid", "left").join(lookup, join_key, "left")
    violations = joined.where(f"(booking_zip = {zip_col}) IS NOT TRUE")
    return violations.select("bid", join_key, "booking_zip", zip_col)


def rule_car_location(spark: SparkSession, source: Source) -> DataFrame:
    """Find assignments with a car not at the booked location, or an unknown car or booking."""
    tables = open_tables(spark, source)
    cars = tables.car_details.selectExpr("plate", "zip AS car_zip")
    return _find_location_mismatches(tables.assigns, tables.bookings, cars)


def rule_handover_location(spark: SparkSession, source: Source) -> DataFrame:
    """Find handovers with an employee from another location, or an unknown employee or booking."""
    tables = open_tables(spark, source)
    employees = tables.employees.selectExpr("eid", "zip AS employee_zip")
    return _find_location_mismatches(tables.handover, tables.bookings, employees)


def rule_hire_within_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find hires that start before or end after their booking, or whose booking is unknown."""
    tables = open_tables(spark, source)
    bookings = tables.bookings.select("bid", "sdate", end_date().alias("edate"))
    in_range = intervals.contains(("sdate", "edate"), ("fromdate", "todate"))
    violations = (
        tables.hires.drop("ccnum")
        .join(bookings, "bid", "left")
        .where(~in_range.eqNullSafe(True))
    )
    return violations.selectExpr(
        "*",
        "IF(fromdate >= sdate, 0, datediff(sdate, fromdate)) AS days_early",
        "IF(todate <= edate, 0, datediff(todate, edate)) AS days_late",
    )


def rule_return_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Find returns whose cost is not the booked rent minus the deposit, or cannot be computed."""
    tables = open_tables(spark, source)
    pricing = tables.bookings.select("bid", "days", *MODEL_KEY).join(
        tables.car_models, MODEL_KEY
    )
    expected = pricing.select("bid", balance().alias("expected_cost"))
    joined = tables.returned.drop("ccnum").join(expected, "bid", "left")
    violations = joined.where("cost IS DISTINCT FROM expected_cost")
    return violations.withColumns(
        {
            "expected_cost": as_money("expected_cost"),
            "difference": as_money(F.expr("cost - expected_cost")),
        }
    )


def rule_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count the bookings per location that violate each of the six rules, and any of them."""
    tables = open_tables(spark, source)
    cars = tables.car_details.selectExpr(
        "plate", "brand AS car_brand", "model AS car_model", "zip AS car_zip"
    )
    employees = tables.employees.selectExpr("eid", "zip AS employee_zip")
    assigns = tables.assigns.join(cars, "plate", "left")
    handovers = tables.handover.join(employees, "eid", "left")
    car_conflicts = count_overlaps(*_rental_overlap_args(tables))
    driver_conflicts = count_overlaps(*_hire_overlap_args(tables))
    # All remaining joins use bid as the join key, so bookings are shuffled only once.
    detail_dfs = [
        assigns.withColumn("assigned", F.isnotnull("plate")).drop("plate"),
        handovers.withColumn("handed_over", F.isnotnull("eid")).drop("eid"),
        tables.hires.select("bid", "fromdate", "todate"),
        car_conflicts.selectExpr("bid", "true AS car_clash"),
        driver_conflicts.selectExpr("bid", "true AS driver_clash"),
    ]
    joined = tables.bookings
    for detail_df in detail_dfs:
        joined = joined.join(detail_df, "bid", "left")
    predicates = {
        "n_car_clash": "car_clash",
        "n_wrong_model": "assigned AND NOT (car_brand <=> brand AND car_model <=> model)",
        "n_wrong_location": "assigned AND NOT car_zip <=> zip",
        "n_wrong_employee": "handed_over AND NOT employee_zip <=> zip",
        "n_driver_clash": "driver_clash",
        "n_hire_outside": "fromdate < sdate OR datediff(todate, sdate) > days",
    }
    predicates["n_any"] = " OR ".join(
        f"({predicate})" for predicate in predicates.values()
    )
    return joined.groupBy("zip").agg(
        F.count("*").alias("n_bookings"),
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        ),
    )


def hire_interval_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the overlap and containment predicates for each requested hire and its booking."""
    tables = open_tables(spark, source)
    requests = (
        filter_by_kind(tables.requests, "hires")
        .select("seq", "bid", "fromdate", "todate")
        .distinct()
    )
    bookings = tables.bookings.select("bid", "sdate", end_date().alias("edate"))
    hire_span = ("fromdate", "todate")
    booking_span = ("sdate", "edate")
    return (
        with_parsed_dates(requests)
        .join(bookings, "bid", "left")
        .select(
            "seq",
            "bid",
            intervals.overlaps(booking_span, hire_span).alias("half_open_overlap"),
            intervals.overlaps_closed(booking_span, hire_span).alias("closed_overlap"),
            intervals.overlaps_turnaround(booking_span, hire_span).alias(
                "turnaround_overlap"
            ),
            intervals.contains(booking_span, hire_span).alias("inside_booking"),
        )
    )
